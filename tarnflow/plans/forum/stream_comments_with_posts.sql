-- uses: forum_rows
SELECT c.kafka_partition, c.kafka_offset, c.subreddit, c.id AS comment_id, p.id AS post_id, p.author AS post_author,
       p.link_flair_text AS post_flair, TRY(c.created_utc - p.created_utc) AS seconds_after_post
FROM forum_objects c
LEFT JOIN forum_rows p
    ON p.topic = 'posts' AND c.subreddit IS NOT DISTINCT FROM p.subreddit AND c.link_id = 't3_' || p.id
WHERE c.topic = 'comments' AND c.id IS NOT NULL
