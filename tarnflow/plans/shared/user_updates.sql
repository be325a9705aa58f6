-- uses: user_records
SELECT * EXCLUDE (topic, raw_value, feature2) FROM user_records WHERE topic = 'table1'
