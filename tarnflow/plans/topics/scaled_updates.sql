-- uses: user_updates
SELECT kafka_timestamp, kafka_key, event_timestamp, user_id, feature1 * 1000 AS feature1 FROM user_updates
