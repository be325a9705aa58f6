-- uses: messages
WITH delays AS (
    SELECT topic,
           epoch_us(max(kafka_timestamp) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset))
               - epoch_us(kafka_timestamp) AS behind
    FROM messages
)
SELECT topic, allowance_seconds, count(*) FILTER (behind > allowance_seconds * 1000000) AS late,
       count(*) AS messages, late / count(*) AS late_share
FROM (SELECT *, unnest([60, 600, 3600, 21600, 86400]::BIGINT[]) AS allowance_seconds FROM delays)
GROUP BY topic, allowance_seconds
