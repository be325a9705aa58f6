-- uses: user_events, user_updates
WITH per_event AS (
    SELECT user_id,
           count(*) FILTER (u.kafka_timestamp <= e.kafka_timestamp) AS earlier,
           count(*) FILTER (u.kafka_timestamp > e.kafka_timestamp) AS later
    FROM user_events e LEFT JOIN user_updates u USING (user_id)
    GROUP BY user_id, e.place
)
SELECT user_id, count(*) AS events,
       count(*) FILTER (earlier = 0 AND later = 0) AS no_value,
       count(*) FILTER (earlier > 0 AND later = 0) AS agree,
       count(*) FILTER (earlier = 0 AND later > 0) AS lookup_only,
       count(*) FILTER (earlier > 0 AND later > 0) AS lookup_newer,
       sum(greatest(earlier, 1))::BIGINT AS ordered_join_rows
FROM per_event
GROUP BY user_id
