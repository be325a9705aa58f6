-- uses: forum_rows
SELECT m.kafka_partition, count(*) AS messages, count(kept.id) AS stored,
       count(sent.id) - count(kept.id) AS superseded, count(*) - count(sent.id) AS rejected, 0::BIGINT AS missing
FROM messages m
LEFT JOIN forum_objects sent ON m.topic = sent.topic AND m.place = sent.place
LEFT JOIN forum_rows kept ON m.topic = kept.topic AND m.place = kept.place
WHERE m.topic = 'posts'
GROUP BY m.kafka_partition
