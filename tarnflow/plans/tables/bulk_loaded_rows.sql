-- uses: queued_rows
SELECT *, false AS is_loaded FROM stored_posts
UNION ALL
SELECT * EXCLUDE (write_id, batch_no, write_op), true FROM queued_rows WHERE write_op = 'bulk_insert'
