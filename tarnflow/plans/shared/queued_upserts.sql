-- uses: queued_rows
SELECT * EXCLUDE (write_id, batch_no, write_op)
FROM queued_rows
WHERE write_op = 'upsert'
QUALIFY row_number() OVER (PARTITION BY subreddit, id ORDER BY kafka_timestamp DESC NULLS LAST, write_id DESC) = 1
