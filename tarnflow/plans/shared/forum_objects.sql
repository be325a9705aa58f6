-- uses: messages
-- The forum messages that are JSON objects. A field is null unless it has its declared type.
WITH parsed AS (
    SELECT *, TRY(decode(raw_value)::JSON) AS doc FROM messages WHERE topic IN ('posts', 'comments')
), untyped AS (
    SELECT *, unnest(from_json(doc, '{
        "archived": "JSON", "can_gild": "JSON", "contest_mode": "JSON", "controversiality": "JSON",
        "created_utc": "JSON", "gilded": "JSON", "hidden": "JSON", "hide_score": "JSON", "is_self": "JSON",
        "locked": "JSON", "num_comments": "JSON", "over_18": "JSON", "quarantine": "JSON", "removed": "JSON",
        "saved": "JSON", "score": "JSON", "score_hidden": "JSON", "spam": "JSON", "spoiler": "JSON",
        "stickied": "JSON", "visited": "JSON"}'))
    FROM parsed
    WHERE json_type(doc) = 'OBJECT'
)
SELECT topic, place, kafka_timestamp, kafka_partition, kafka_offset, doc -> 'preview' AS preview,
       unnest(from_json(doc, '{
           "author": "TEXT", "author_flair_text": "TEXT", "body": "TEXT", "domain": "TEXT", "id": "TEXT",
           "link_flair_css_class": "TEXT", "link_flair_text": "TEXT", "link_id": "TEXT", "link_title": "TEXT",
           "link_url": "TEXT", "name": "TEXT", "parent_id": "TEXT", "permalink": "TEXT", "post_hint": "TEXT",
           "selftext": "TEXT", "subreddit": "TEXT", "subreddit_id": "TEXT", "subreddit_type": "TEXT",
           "thumbnail": "TEXT", "title": "TEXT", "url": "TEXT"}')),
       TRY_CAST(regexp_extract(
           COLUMNS(['controversiality', 'created_utc', 'gilded', 'num_comments', 'score'])::TEXT, '^-?\d+$'
       ) AS BIGINT),
       (MAP {'true': true, 'false': false})[COLUMNS([
           'archived', 'can_gild', 'contest_mode', 'hidden', 'hide_score', 'is_self', 'locked', 'over_18',
           'quarantine', 'removed', 'saved', 'score_hidden', 'spam', 'spoiler', 'stickied', 'visited'
       ])::TEXT]
FROM untyped
