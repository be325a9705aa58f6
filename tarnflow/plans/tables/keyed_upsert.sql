-- uses: queued_upserts
SELECT s.* FROM stored_posts s
ANTI JOIN queued_upserts b ON s.id = b.id AND s.subreddit IS NOT DISTINCT FROM b.subreddit
UNION ALL
SELECT * FROM queued_upserts
