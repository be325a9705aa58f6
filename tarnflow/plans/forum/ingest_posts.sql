-- uses: forum_rows
SELECT kafka_timestamp, kafka_partition, kafka_offset, archived, author, can_gild, contest_mode, created_utc,
       domain, gilded, hidden, hide_score, id, is_self, link_flair_css_class, link_flair_text, locked, name,
       num_comments, over_18, permalink, post_hint, quarantine, removed, saved, score, selftext, spam, spoiler,
       stickied, subreddit, subreddit_id, thumbnail, title, url, visited
FROM forum_rows
WHERE topic = 'posts'
