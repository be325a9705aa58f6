-- uses: corrected_readings
SELECT file_id, lag(reading_at) OVER (PARTITION BY file_id ORDER BY reading_at) AS gap_start, reading_at AS gap_end,
       ceil((epoch(gap_end) - epoch(gap_start)) / 60)::BIGINT - 1 AS missing_minutes
FROM corrected_readings
QUALIFY missing_minutes > 0
