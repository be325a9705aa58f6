-- uses: user_pairs
SELECT table2_kafka_timestamp AS kafka_timestamp, lpad(hex(table2_user_id::BIGINT & 4294967295), 8, '0') AS key_hex,
       event_timestamp, table2_user_id AS user_id, feature1, feature2
FROM user_pairs
QUALIFY row_number() OVER (PARTITION BY event_place ORDER BY update_place DESC) = 1
