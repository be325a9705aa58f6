-- uses: corrected_readings
WITH held_out AS (
    SELECT * FROM corrected_readings
    WINDOW whole_file AS (PARTITION BY file_id)
    QUALIFY 5 * epoch(reading_at) > epoch(min(reading_at) OVER whole_file) + 4 * epoch(max(reading_at) OVER whole_file)
)
SELECT h.file_id, h.reading_at, h.global_active_power AS actual_kw, earlier.global_active_power AS baseline_kw
FROM held_out h
JOIN corrected_readings earlier
    ON h.file_id = earlier.file_id AND h.reading_at = earlier.reading_at + INTERVAL 15 MINUTES
