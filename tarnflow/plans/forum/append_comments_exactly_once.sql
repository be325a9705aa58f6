-- uses: forum_objects
SELECT kafka_timestamp, kafka_partition, kafka_offset, subreddit, id, author, score, body
FROM forum_objects
WHERE topic = 'comments' AND id IS NOT NULL
