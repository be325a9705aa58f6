WITH usable AS (
    SELECT isodow(TRY_CAST(reading_date AS DATE))::INT AS weekday_no, TRY_CAST(left(reading_time, 2) AS INT) AS hour_no,
           global_active_power AS kw, kw * 1000 / 60 - sub_metering_1 - sub_metering_2 - sub_metering_3 AS unmetered
    FROM meter_archive
    WHERE regexp_full_match(reading_date, '\d{4}-\d\d-\d\d') AND weekday_no IS NOT NULL AND isfinite(kw)
      AND regexp_full_match(reading_time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
)
SELECT weekday_no, hour_no, count(*) AS readings, avg(kw) AS avg_kw, median(kw) AS median_kw,
       avg(unmetered) FILTER (isfinite(unmetered)) AS avg_unmetered_wh
FROM usable
GROUP BY ROLLUP (weekday_no, hour_no)
HAVING count(*) > 0
