-- uses: forum_objects
SELECT id, parent_id, nullif(author, '[deleted]') AS author, coalesce(score, 0) AS score
FROM forum_objects
WHERE topic = 'comments' AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY place DESC) = 1
