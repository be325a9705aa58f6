-- uses: messages
SELECT table_name, kafka_partition, count(*) AS messages, min(kafka_offset) AS first_offset,
       max(kafka_offset) AS last_offset, coalesce(sum(skipped), 0)::BIGINT AS missing_offsets,
       count(*) - count(raw_value) AS tombstones, count(*) - count(kafka_key) AS null_keys,
       coalesce(sum(octet_length(raw_value)), 0)::BIGINT AS value_bytes, count(*) FILTER (steps_back) AS backward_steps
FROM (
    SELECT *, kafka_offset - lag(kafka_offset) OVER arrival - 1 AS skipped,
           kafka_timestamp < lag(kafka_timestamp) OVER arrival AS steps_back
    FROM messages
    WINDOW arrival AS (PARTITION BY topic, kafka_partition ORDER BY kafka_offset)
)
GROUP BY ALL
