-- uses: forum_objects
SELECT m.topic, m.kafka_timestamp, m.kafka_partition, m.kafka_offset,
       CASE WHEN raw_value IS NULL THEN 'tombstone' WHEN o.topic IS NULL THEN 'malformed' ELSE 'no_id' END AS reason,
       raw_value
FROM messages m
LEFT JOIN forum_objects o ON m.topic = o.topic AND m.place = o.place
WHERE m.topic IN ('posts', 'comments') AND id IS NULL
