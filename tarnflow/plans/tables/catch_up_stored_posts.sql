-- uses: forum_rows
SELECT p.subreddit, p.id,
       CASE WHEN count(s.id) = 0 THEN 'insert'
            WHEN bool_and((s.author, s.title, s.created_utc, s.score, s.num_comments)
                          IS NOT DISTINCT FROM (p.author, p.title, p.created_utc, p.score, p.num_comments))
                THEN 'unchanged'
            ELSE 'update' END AS change_type,
       count(s.id) AS replaced_rows, max(s.kafka_timestamp) AS old_timestamp,
       p.kafka_timestamp AS new_timestamp, p.score AS new_score
FROM forum_rows p
LEFT JOIN stored_posts s ON p.id = s.id AND p.subreddit IS NOT DISTINCT FROM s.subreddit
WHERE topic = 'posts'
GROUP BY p.subreddit, p.id, p.kafka_timestamp, p.score
