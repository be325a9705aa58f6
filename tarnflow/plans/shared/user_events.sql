-- uses: user_records
SELECT * EXCLUDE (topic, raw_value, feature1) FROM user_records WHERE topic = 'table2'
