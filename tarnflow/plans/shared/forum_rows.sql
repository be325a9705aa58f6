-- uses: forum_objects
-- The current posts and comments: the last message per topic, community and id.
SELECT *, nullif(author, '[deleted]') AS named_author,
       CASE WHEN created_utc BETWEEN -62135596800 AND 253402300799
            THEN make_timestamp(created_utc * 1000000)::DATE END AS created_day
FROM forum_objects
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, subreddit, id ORDER BY place DESC) = 1
