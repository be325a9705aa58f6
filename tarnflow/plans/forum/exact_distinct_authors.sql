-- uses: forum_objects
SELECT subreddit, date_trunc('week', make_timestamp(epoch_us(kafka_timestamp)))::DATE AS week_start,
       count(*) AS messages, count(DISTINCT author) AS authors
FROM forum_objects
WHERE topic = 'comments' AND subreddit IS NOT NULL AND author <> '[deleted]'
GROUP BY CUBE (subreddit, week_start)
