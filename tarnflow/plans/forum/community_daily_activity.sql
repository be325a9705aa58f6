-- uses: forum_rows
SELECT subreddit, created_day AS activity_day,
       count(*) FILTER (topic = 'posts') AS posts,
       count(*) FILTER (topic = 'comments') AS comments,
       count(DISTINCT named_author) AS active_authors,
       coalesce(sum(score) FILTER (topic = 'comments'), 0)::BIGINT AS comment_score,
       count(*) FILTER (topic = 'comments' AND controversiality > 0) / nullif(comments, 0) AS controversial_share
FROM forum_rows
WHERE created_day IS NOT NULL
GROUP BY subreddit, created_day
