-- uses: user_events, user_updates
SELECT u.user_id AS table1_user_id, u.kafka_timestamp AS table1_kafka_timestamp, feature1,
       e.user_id AS table2_user_id, e.kafka_timestamp AS table2_kafka_timestamp, feature2
FROM user_events e
LEFT JOIN user_updates u
    ON e.user_id = u.user_id AND epoch_us(e.kafka_timestamp) - epoch_us(u.kafka_timestamp) BETWEEN 0 AND 3600000000
