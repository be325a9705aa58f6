-- uses: archive_readings
SELECT * FROM archive_readings
