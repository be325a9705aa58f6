-- uses: forum_rows
WITH members AS (
    SELECT subreddit, named_author, count(*) OVER (PARTITION BY subreddit) AS size
    FROM forum_rows
    WHERE topic = 'comments' AND subreddit IS NOT NULL AND named_author IS NOT NULL
    GROUP BY subreddit, named_author
)
SELECT a.subreddit AS community_a, b.subreddit AS community_b, a.size AS members_a, b.size AS members_b,
       count(*) AS shared, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM members a JOIN members b ON a.named_author = b.named_author AND a.subreddit < b.subreddit
GROUP BY a.subreddit, b.subreddit, a.size, b.size
