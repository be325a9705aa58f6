-- uses: routed_records
SELECT topic AS table_name, subreddit, count(*) AS row_count, count(DISTINCT author) AS authors,
       coalesce(sum(score), 0)::BIGINT AS score_sum, max(polled_at) AS newest
FROM (
    SELECT * FROM routed_records
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY topic, subreddit, id ORDER BY polled_at DESC, feed_id DESC) = 1
)
GROUP BY ALL
