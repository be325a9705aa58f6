-- uses: queued_rows
SELECT *, count(*) OVER (PARTITION BY batch_no, subreddit, id) AS versions
FROM queued_rows
QUALIFY row_number() OVER (
    PARTITION BY batch_no, subreddit, id ORDER BY kafka_timestamp DESC NULLS LAST, write_id DESC
) = 1
