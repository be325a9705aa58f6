-- uses: user_records
SELECT * EXCLUDE (topic, place, raw_value) FROM user_records
WHERE topic = 'joined-tables'
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY place DESC) = 1
