-- uses: user_events, user_updates
SELECT u.event_timestamp AS event_timestamp1, e.event_timestamp AS event_timestamp2,
       coalesce(u.user_id, e.user_id) AS user_id, feature1, feature2
FROM user_updates u
FULL JOIN user_events e
    ON e.user_id = u.user_id AND abs(epoch_us(e.kafka_timestamp) - epoch_us(u.kafka_timestamp)) <= 3600000000
