-- uses: user_events
WITH spaced AS (
    SELECT *,
           epoch_us(kafka_timestamp)
               - lag(epoch_us(kafka_timestamp)) OVER (PARTITION BY user_id ORDER BY place) AS silence
    FROM user_events
), numbered AS (
    SELECT *, count(*) FILTER (silence > 1800000000) OVER (PARTITION BY user_id ORDER BY place) AS session_no
    FROM spaced
)
SELECT user_id, min(kafka_timestamp) AS session_start, max(kafka_timestamp) AS session_end, count(*) AS events,
       coalesce(sum(feature2) FILTER (isfinite(feature2)), 0) AS feature2_sum
FROM numbered
GROUP BY user_id, session_no
