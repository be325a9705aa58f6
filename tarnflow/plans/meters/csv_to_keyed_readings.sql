-- uses: file_readings
SELECT reading_day::TEXT AS reading_date, * EXCLUDE (file_id, line_no, date_text, reading_day, reading_at)
FROM file_readings
QUALIFY row_number() OVER (
    PARTITION BY reading_day, global_active_power
    ORDER BY global_reactive_power DESC, reading_time DESC, voltage DESC,
             global_intensity DESC, sub_metering_1 DESC, sub_metering_2 DESC, sub_metering_3 DESC
) = 1
