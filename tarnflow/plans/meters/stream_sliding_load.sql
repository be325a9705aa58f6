-- uses: meter_records
SELECT to_timestamp(first_second) AS window_start, to_timestamp(first_second + 900) AS window_end, count(*) AS readings,
       avg(global_active_power) FILTER (isfinite(global_active_power)) AS avg_active_power,
       max(global_active_power) FILTER (isfinite(global_active_power)) AS max_active_power,
       min(voltage) FILTER (isfinite(voltage)) AS min_voltage
FROM (SELECT *, (floor(epoch(kafka_timestamp) / 300) - unnest([0, 1, 2])) * 300 AS first_second FROM meter_records)
WHERE is_latest
GROUP BY first_second
