-- uses: user_events, latest_by_key
SELECT e.kafka_partition, e.kafka_offset,
       u.user_id AS table1_user_id, u.kafka_timestamp AS table1_kafka_timestamp, feature1,
       e.user_id AS table2_user_id, e.kafka_timestamp AS table2_kafka_timestamp, feature2
FROM user_events e LEFT JOIN latest_by_key u ON e.user_id = u.user_id
