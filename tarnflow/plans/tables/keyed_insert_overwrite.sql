-- uses: queued_rows
WITH batch AS (SELECT * EXCLUDE (write_id, batch_no, write_op) FROM queued_rows WHERE write_op = 'insert_overwrite')
SELECT s.* FROM stored_posts s ANTI JOIN batch b ON s.subreddit IS NOT DISTINCT FROM b.subreddit
UNION ALL
SELECT * FROM batch
