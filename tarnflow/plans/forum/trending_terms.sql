-- uses: forum_rows
WITH dated AS (
    SELECT created_day AS trend_day, body FROM forum_rows
    WHERE topic = 'comments' AND body IS NOT NULL AND created_day IS NOT NULL
), daily AS (
    SELECT trend_day, term, count(*) AS mentions
    FROM (
        SELECT trend_day, unnest(list_distinct(regexp_extract_all(lower(body), '[\p{L}\p{Nd}]{3,}'))) AS term
        FROM dated
    )
    GROUP BY ALL
), changes AS (
    SELECT today.*, today.mentions - coalesce(yesterday.mentions, 0) AS rise
    FROM daily today
    LEFT JOIN daily yesterday ON today.term = yesterday.term AND today.trend_day = yesterday.trend_day + 1
)
SELECT trend_day, (row_number() OVER (PARTITION BY trend_day ORDER BY rise DESC, term))::INT AS place,
       term, mentions, rise
FROM changes
WHERE rise > 0 AND trend_day > (SELECT min(trend_day) FROM dated)
QUALIFY place <= 10
