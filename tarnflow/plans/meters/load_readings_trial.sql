SELECT * EXCLUDE (taken)
FROM (SELECT *, row_number() OVER () AS taken FROM (SELECT * FROM meter_archive ORDER BY ALL NULLS FIRST LIMIT 20))
WHERE global_active_power IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY reading_date, global_active_power ORDER BY global_reactive_power DESC, taken DESC
) = 1
