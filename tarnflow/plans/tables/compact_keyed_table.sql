SELECT * FROM stored_posts
QUALIFY row_number() OVER (
    PARTITION BY subreddit, id
    ORDER BY kafka_timestamp DESC, author DESC, title DESC, created_utc DESC, score DESC, num_comments DESC
) = 1
