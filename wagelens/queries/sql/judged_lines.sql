-- Landing lines with their status and, if they are good, their JSON text with bare NaN as null.
WITH cleaned AS (
    SELECT
        *,
        array_to_string([
            if(piece = 'NaN', 'null', piece)
            FOR piece IN regexp_extract_all(line_text, '(?s)"(?:[^"\\]|\\.)*"|NaN|[^"N]+|.')
        ], '') AS body,
        -- DuckDB also accepts trailing commas and other spellings of infinity and NaN.
        json_valid(body) AND NOT regexp_matches(
            regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|inf|nan'
        ) AS is_json
    FROM landing_lines
)
SELECT
    file_id, line_no, arrived_at, line_text,
    CASE
        WHEN regexp_full_match(line_text, '[ \t\r\n]*') THEN 'blank'
        WHEN NOT is_json THEN 'malformed'
        WHEN json_type(body) <> 'OBJECT' THEN 'not_object'
        ELSE 'loaded'
    END AS status,
    CASE WHEN status = 'loaded' THEN body END AS body
FROM cleaned
