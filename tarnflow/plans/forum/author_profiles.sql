-- uses: forum_rows
WITH homes AS (
    SELECT named_author, subreddit AS home_community
    FROM forum_rows
    WHERE subreddit IS NOT NULL
    GROUP BY named_author, subreddit
    QUALIFY row_number() OVER (PARTITION BY named_author ORDER BY count(*) DESC, subreddit) = 1
)
SELECT named_author AS author,
       count(*) FILTER (topic = 'posts') AS posts, count(*) FILTER (topic = 'comments') AS comments,
       coalesce(sum(score), 0)::BIGINT AS total_score, count(DISTINCT subreddit) AS communities, home_community,
       min(created_utc) AS first_created, max(created_utc) AS last_created
FROM forum_rows LEFT JOIN homes USING (named_author)
WHERE named_author IS NOT NULL
GROUP BY named_author, home_community
