-- uses: forum_rows
SELECT kafka_timestamp, kafka_partition, kafka_offset, archived, author, author_flair_text, body, can_gild,
       controversiality, created_utc, gilded, id, link_id, link_title, link_url, name, parent_id, saved, score,
       score_hidden, stickied, subreddit, subreddit_id, subreddit_type
FROM forum_rows
WHERE topic = 'comments'
