-- uses: file_readings
SELECT * FROM file_readings
WHERE reading_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_id, reading_at ORDER BY line_no DESC) = 1
