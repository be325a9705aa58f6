SELECT id, count(*) AS copies, count(DISTINCT stored_posts) AS distinct_rows, count(DISTINCT [subreddit]) AS partitions,
       CASE partitions WHEN 1 THEN 'repeated' WHEN copies THEN 'moved' ELSE 'both' END AS problem,
       first(subreddit ORDER BY kafka_timestamp DESC NULLS LAST, subreddit DESC NULLS LAST) AS newest_subreddit,
       max(kafka_timestamp) AS newest_timestamp
FROM stored_posts
GROUP BY id
HAVING count(*) > 1
