-- uses: avro_records
SELECT topic, place, raw_value, kafka_timestamp, kafka_partition, kafka_offset, kafka_key,
       integers['event_timestamp'] AS event_timestamp, integers['user_id']::INT AS user_id,
       doubles['feature1'] AS feature1, doubles['feature2'] AS feature2
FROM avro_records
WHERE is_latest AND topic <> 'power-consumption'
