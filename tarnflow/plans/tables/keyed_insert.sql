-- uses: queued_rows
SELECT * FROM stored_posts
UNION ALL
SELECT * EXCLUDE (write_id, batch_no, write_op) FROM queued_rows WHERE write_op = 'insert'
