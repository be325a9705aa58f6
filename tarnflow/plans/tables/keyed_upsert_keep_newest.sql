-- uses: queued_upserts
WITH winners AS (
    SELECT b.* FROM queued_upserts b
    ANTI JOIN stored_posts s ON s.id = b.id AND s.subreddit IS NOT DISTINCT FROM b.subreddit
                            AND s.kafka_timestamp > coalesce(b.kafka_timestamp, '-infinity')
)
SELECT s.* FROM stored_posts s ANTI JOIN winners b ON s.id = b.id AND s.subreddit IS NOT DISTINCT FROM b.subreddit
UNION ALL
SELECT * FROM winners
