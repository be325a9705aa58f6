-- uses: forum_objects
WITH objects AS (
    SELECT subreddit, link_id, author, count(*) OVER () AS total FROM forum_objects WHERE topic = 'comments'
)
SELECT field_name, field_value, count(*) AS messages, total
FROM objects UNPIVOT (field_value FOR field_name IN (subreddit, link_id, author))
GROUP BY field_name, field_value, total
HAVING count(*) * 200 >= total
