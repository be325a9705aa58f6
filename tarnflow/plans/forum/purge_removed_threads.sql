-- uses: forum_rows
WITH marked AS (
    SELECT topic, subreddit,
           CASE topic
               WHEN 'posts' THEN removed OR spam
               ELSE link_id IN (SELECT 't3_' || id FROM forum_rows WHERE topic = 'posts' AND (removed OR spam))
           END AS goes
    FROM forum_rows
)
SELECT topic AS table_name, subreddit, count(*) AS rows_before, count(*) FILTER (goes) AS rows_deleted,
       count(*) FILTER (goes IS NOT TRUE) AS rows_after
FROM marked
GROUP BY ALL
