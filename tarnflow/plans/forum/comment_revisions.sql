-- uses: forum_objects
WITH steps AS (
    SELECT *, row_number() OVER history AS step, body IS DISTINCT FROM lag(body) OVER history AS differs
    FROM forum_objects
    WHERE topic = 'comments' AND id IS NOT NULL
    WINDOW history AS (PARTITION BY subreddit, id ORDER BY place)
)
SELECT subreddit, id, count(*) AS messages,
       count(*) FILTER (step > 1 AND differs AND body IS DISTINCT FROM '[deleted]') AS edits,
       last(body ORDER BY step) IS NOT DISTINCT FROM '[deleted]' AS is_deleted,
       last(score ORDER BY step) - first(score ORDER BY step) AS score_change,
       min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen
FROM steps
GROUP BY subreddit, id
HAVING count(*) > 1
