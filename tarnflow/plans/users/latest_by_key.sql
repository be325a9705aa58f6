-- uses: user_updates
SELECT user_id, kafka_timestamp, kafka_partition, kafka_offset, event_timestamp, feature1 FROM user_updates
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY place DESC) = 1
