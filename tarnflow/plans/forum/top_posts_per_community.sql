-- uses: forum_rows
SELECT * FROM (
    SELECT subreddit, date_trunc('week', created_day)::DATE AS week_start,
           (row_number() OVER (PARTITION BY subreddit, week_start ORDER BY score DESC, id))::INT AS place,
           id, title, author, score
    FROM forum_rows
    WHERE topic = 'posts' AND removed IS NOT TRUE AND spam IS NOT TRUE AND score IS NOT NULL AND created_day IS NOT NULL
)
WHERE place <= 10
