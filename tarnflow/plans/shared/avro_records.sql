-- uses: messages
-- Every message under every Avro version of its subject that reads a whole record from it.
-- The walk takes one field per step off the front of the hexadecimal value.
WITH RECURSIVE declared AS (
    SELECT schema_id, unnest(fields) AS field, generate_subscripts(fields, 1) AS field_no, len(fields) AS field_count
    FROM (SELECT schema_id, json_extract(schema_text, '$.fields[*]') AS fields FROM schema_versions)
), layout AS (
    SELECT schema_id, field_no, field_count, field ->> 'name' AS name,
           CASE WHEN json_type(field, '$.type') = 'ARRAY' THEN field ->> '$.type[*]' END AS branches,
           coalesce(field ->> '$.type.type', field ->> '$.type') AS plain
    FROM declared
), walk AS (
    SELECT topic, place, schema_id, 0::BIGINT AS taken, false AS is_whole, substr(hex(raw_value), 11) AS rest,
           MAP {}::MAP(VARCHAR, BIGINT) AS integers,
           MAP {}::MAP(VARCHAR, DOUBLE) AS doubles,
           MAP {}::MAP(VARCHAR, VARCHAR) AS texts
    FROM messages JOIN schema_versions ON subject = topic || '-value' AND schema_type = 'avro'
    UNION ALL
    SELECT topic, place, schema_id, field_no, field_no = field_count, substr(body, width::BIGINT + 1),
           map_concat(integers, MAP {name: CASE WHEN kind IN ('int', 'long') THEN number END}),
           map_concat(doubles, MAP {name: CASE WHEN bits >> 63 = 1 THEN -magnitude ELSE magnitude END}),
           map_concat(texts, MAP {name: spelled})
    FROM (
        SELECT *,
               CASE kind WHEN 'null' THEN 0 WHEN 'double' THEN 16
                         WHEN 'string' THEN len(digits) + 2 * number::HUGEINT ELSE len(digits) END AS width,
               CASE WHEN kind = 'string' AND number BETWEEN 0 AND len(body)
                    THEN TRY(decode(unhex(substr(body, len(digits) + 1, 2 * number)))) END AS spelled,
               CASE (bits >> 52) & 2047
                    WHEN 2047 THEN (CASE WHEN fraction = 0 THEN 'inf' ELSE 'nan' END)::DOUBLE
                    WHEN 0 THEN fraction * pow(2, -1022)
                    ELSE (1 + fraction) * pow(2, ((bits >> 52) & 2047)::INT - 1023) END AS magnitude
        FROM (
            SELECT *,
                   regexp_extract(body, '^(?:[89A-F].){0,9}[0-7].') AS digits,
                   list_sum([(('0x' || octet)::INT & 127)::HUGEINT << (7 * (i - 1))
                             FOR octet, i IN regexp_extract_all(digits, '..')]) AS zigzag,
                   TRY_CAST(CASE WHEN zigzag % 2 = 0 THEN zigzag // 2 ELSE -(zigzag + 1) // 2 END AS BIGINT) AS number,
                   CASE WHEN kind = 'double' THEN TRY_CAST(
                       '0x' || list_aggregate(list_reverse(regexp_extract_all(left(body, 16), '..')), 'string_agg', '')
                       AS UBIGINT) END AS bits,
                   (bits & 4503599627370495::UBIGINT) / pow(2, 52) AS fraction
            FROM (
                SELECT walk.*, field_no, field_count, name,
                       CASE WHEN branches IS NULL THEN plain
                            ELSE branches[list_position(['00', '02', '04', '06'], left(rest, 2))] END AS kind,
                       CASE WHEN branches IS NULL THEN rest ELSE substr(rest, 3) END AS body
                FROM walk JOIN layout ON walk.schema_id = layout.schema_id AND field_no = taken + 1
            )
        )
    )
    WHERE width <= len(body) AND CASE kind
        WHEN 'string' THEN spelled IS NOT NULL
        WHEN 'int' THEN TRY_CAST(number AS INT) IS NOT NULL
        WHEN 'long' THEN number IS NOT NULL
        ELSE kind IS NOT NULL END
)
SELECT messages.*, schema_id, version_no, is_latest, integers, doubles, texts
FROM walk
JOIN messages USING (topic, place)
JOIN (SELECT *, version_no = max(version_no) OVER (PARTITION BY subject) AS is_latest FROM schema_versions)
    USING (schema_id)
WHERE is_whole
