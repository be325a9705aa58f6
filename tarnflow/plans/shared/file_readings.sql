-- uses: file_lines
SELECT file_id, line_no, fields[1] AS date_text,
       CASE WHEN regexp_full_match(fields[1], '\d\d?/\d\d?/\d{4}')
            THEN try_strptime(fields[1], '%d/%m/%Y')::DATE END AS reading_day,
       fields[2] AS reading_time,
       CASE WHEN regexp_full_match(fields[2], '([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN reading_day + fields[2]::TIME END AS reading_at,
       numbers[1] AS global_active_power, numbers[2] AS global_reactive_power,
       numbers[3] AS voltage, numbers[4] AS global_intensity,
       numbers[5] AS sub_metering_1, numbers[6] AS sub_metering_2, numbers[7] AS sub_metering_3
FROM file_lines
WHERE list_count(numbers) = 7
