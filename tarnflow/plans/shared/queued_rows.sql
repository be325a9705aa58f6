SELECT * FROM post_batches WHERE id IS NOT NULL
