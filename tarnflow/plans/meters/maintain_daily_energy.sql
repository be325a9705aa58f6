-- uses: archive_readings
WITH finite AS (
    SELECT reading_date, CASE WHEN isfinite(COLUMNS('_active_|^sub_')) THEN COLUMNS('_active_|^sub_') END
    FROM (SELECT * FROM meter_archive UNION ALL SELECT * FROM archive_readings)
)
SELECT TRY_CAST(reading_date AS DATE) AS reading_day, count(*) AS readings,
       coalesce(sum(global_active_power), 0) / 60 AS active_kwh,
       (coalesce(sum(sub_metering_1), 0) + coalesce(sum(sub_metering_2), 0) + coalesce(sum(sub_metering_3), 0)) / 1000
           AS sub_metered_kwh,
       max(global_active_power) AS peak_kw
FROM finite
WHERE regexp_full_match(reading_date, '\d{4}-\d\d-\d\d') AND reading_day IS NOT NULL
GROUP BY reading_day
