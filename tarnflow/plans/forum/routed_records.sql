SELECT * FROM (
    SELECT 'posts' AS topic, feed_id, polled_at, unnest(post_data) FROM forum_feed WHERE kind = 'post'
    UNION ALL BY NAME
    SELECT 'comments' AS topic, feed_id, polled_at, unnest(comment_data) FROM forum_feed WHERE kind = 'comment'
)
WHERE subreddit IN ('ZorvaCoin', 'Velbit', 'vlb', 'TalmoMarkets', 'zorvabeginners',
                    'KespaWallets', 'OrbuleTokens', 'altvelm', 'MirdaMining', 'Norvu_General')
