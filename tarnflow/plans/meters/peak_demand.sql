-- uses: corrected_readings
WITH demands AS (
    SELECT file_id, reading_at, reading_at::DATE AS reading_day, avg(global_active_power) OVER quarter_hour AS demand
    FROM corrected_readings
    WINDOW quarter_hour AS (PARTITION BY file_id ORDER BY reading_at RANGE INTERVAL 899 SECONDS PRECEDING)
    QUALIFY count(*) OVER quarter_hour >= 10
)
SELECT file_id, reading_day, count(*) AS windows, peak_kw, min(reading_at) FILTER (peak_kw - demand <= 1e-6) AS peak_end
FROM (SELECT *, max(demand) OVER (PARTITION BY file_id, reading_day) AS peak_kw FROM demands)
GROUP BY ALL
