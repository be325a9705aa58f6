-- uses: file_lines
SELECT file_id, line_no, line_text,
       CASE WHEN len(fields) < 9 THEN 'too_few_fields' ELSE 'not_a_number' END AS reason,
       CASE WHEN len(fields) >= 9
            THEN 2 + list_position([number IS NULL FOR number IN numbers], true) END::INT AS field_no
FROM file_lines
WHERE list_count(numbers) < 7
