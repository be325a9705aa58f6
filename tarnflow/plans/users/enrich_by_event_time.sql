-- uses: user_events, user_updates
SELECT e.kafka_partition, e.kafka_offset, e.user_id, e.event_timestamp, feature2, feature1,
       TRY(e.event_timestamp - u.event_timestamp) AS age_ms
FROM user_events e LEFT JOIN user_updates u ON e.user_id = u.user_id AND u.event_timestamp <= e.event_timestamp
QUALIFY row_number() OVER (PARTITION BY e.place ORDER BY u.event_timestamp DESC, u.place DESC) = 1
