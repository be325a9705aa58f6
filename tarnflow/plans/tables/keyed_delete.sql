SELECT s.* FROM stored_posts s
ANTI JOIN post_batches b ON b.write_op = 'delete' AND s.id = b.id AND s.subreddit IS NOT DISTINCT FROM b.subreddit
