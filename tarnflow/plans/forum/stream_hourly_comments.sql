-- uses: forum_objects
SELECT to_timestamp(floor(epoch(kafka_timestamp) / 3600) * 3600) AS window_start, subreddit, count(*) AS messages,
       count(*) FILTER (starts_with(parent_id, 't3_')) AS top_level,
       count(*) FILTER (controversiality > 0) AS controversial, max(score) AS max_score
FROM forum_objects
WHERE topic = 'comments' AND id IS NOT NULL
GROUP BY ALL
