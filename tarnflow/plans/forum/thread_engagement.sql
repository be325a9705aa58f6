-- uses: forum_rows
SELECT p.subreddit, p.id, count(c.id) AS comments, count(DISTINCT c.named_author) AS commenters,
       count(*) FILTER (c.parent_id = c.link_id) AS top_level,
       TRY_CAST(min(c.created_utc)::HUGEINT - p.created_utc AS BIGINT) AS first_reply_seconds,
       p.num_comments - count(c.id) AS uncaptured
FROM forum_rows p
LEFT JOIN forum_rows c ON c.topic = 'comments' AND c.link_id = 't3_' || p.id
WHERE p.topic = 'posts'
GROUP BY p.subreddit, p.id, p.created_utc, p.num_comments
