SELECT reading_date, sum(copies)::BIGINT AS rows_before, count(*) AS rows_after,
       min(kafka_timestamp) AS first_sent, max(kafka_timestamp) AS last_sent, 1::BIGINT AS files_after
FROM (SELECT *, count(*) AS copies FROM meter_archive GROUP BY ALL)
GROUP BY reading_date
