-- uses: user_pairs
SELECT table2_user_id AS user_id, table2_kafka_timestamp AS kafka_timestamp, event_timestamp, feature1, feature2
FROM user_pairs
QUALIFY row_number() OVER (PARTITION BY table2_user_id ORDER BY event_place DESC, update_place DESC) = 1
