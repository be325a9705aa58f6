-- uses: fitting_previews
SELECT m.kafka_timestamp, m.kafka_partition, m.kafka_offset, kafka_key, archived, author, can_gild, contest_mode,
       created_utc, domain, gilded, hidden, hide_score, o.id, is_self, link_flair_css_class, link_flair_text,
       locked, name, num_comments, over_18, permalink, post_hint, quarantine, removed, saved, score, selftext,
       spam, spoiler, stickied, subreddit, subreddit_id, thumbnail, title, url, visited,
       p.preview IS NOT NULL AS has_preview
FROM messages m
LEFT JOIN forum_objects o ON m.topic = o.topic AND m.place = o.place
LEFT JOIN fitting_previews p ON m.place = p.place
WHERE m.topic = 'posts'
