-- Meter file lines after the header, with a null in `numbers` for each bad measure.
SELECT *,
       [regexp_replace(field, '(?s)^"(.*)"$', '\1') FOR field IN string_split(line_text, ';')] AS fields,
       [CASE WHEN regexp_full_match(field, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                  AND isfinite(TRY_CAST(field AS DOUBLE))
             THEN TRY_CAST(field AS DOUBLE) END
        FOR field IN fields[3:9]] AS numbers
FROM meter_csv_lines
WHERE line_no <> 1
