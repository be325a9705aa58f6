-- uses: messages
WITH framed AS (
    SELECT *, CASE WHEN regexp_matches(hex(raw_value), '^00.{8}')
                   THEN ('0x' || hex(raw_value)[3:10])::BIGINT END AS schema_id
    FROM messages
    WHERE topic NOT IN ('posts', 'comments')
), known AS (
    SELECT *, max(version_no) OVER (PARTITION BY subject) AS latest_no FROM schema_versions
)
SELECT topic,
       CASE WHEN raw_value IS NULL THEN 'tombstone'
            WHEN octet_length(raw_value) < 5 THEN 'short'
            WHEN schema_id IS NULL THEN 'bad_magic'
            WHEN subject IS NULL THEN 'unknown_schema'
            WHEN subject <> topic || '-value' THEN 'foreign_schema'
            WHEN version_no <> latest_no THEN 'old_version'
            ELSE 'current' END AS status,
       schema_id, count(*) AS messages, min(kafka_timestamp) AS first_seen, max(kafka_timestamp) AS last_seen
FROM framed LEFT JOIN known USING (schema_id)
GROUP BY ALL
