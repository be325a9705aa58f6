-- uses: reply_edges
WITH RECURSIVE links AS (
    SELECT * FROM reply_edges INTERSECT SELECT target, source FROM reply_edges
), reached AS (
    SELECT source AS origin, source AS author FROM links GROUP BY source HAVING source < min(target)
    UNION
    SELECT origin, target FROM reached JOIN links ON author = source WHERE origin < target
), members AS (
    SELECT author, min(origin) AS circle FROM reached GROUP BY author
)
SELECT author, count(*) AS partners, circle, count(*) OVER (PARTITION BY circle) AS circle_size
FROM members JOIN links ON author = source
GROUP BY author, circle
