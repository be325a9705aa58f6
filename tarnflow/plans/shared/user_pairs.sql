-- uses: user_events, user_updates
-- Each event with every update of its user at or before it, or with nulls.
SELECT u.user_id AS table1_user_id, u.kafka_timestamp AS table1_kafka_timestamp, feature1,
       e.user_id AS table2_user_id, e.kafka_timestamp AS table2_kafka_timestamp, feature2,
       e.event_timestamp, e.place AS event_place, u.place AS update_place
FROM user_events e
LEFT JOIN user_updates u ON e.user_id = u.user_id AND u.kafka_timestamp <= e.kafka_timestamp
