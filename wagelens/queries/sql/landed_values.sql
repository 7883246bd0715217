-- The last value of every top-level key of every good landing line.
SELECT
    file_id, line_no, arrived_at,
    entry.key AS field_name,
    CASE
        WHEN entry.type = 'VARCHAR' THEN 'string'
        WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(entry.type)
    END AS json_type,
    entry.value ->> '$' AS cell
FROM $judged_lines, json_each(body) AS entry
QUALIFY row_number() OVER (PARTITION BY file_id, line_no, entry.key ORDER BY entry.id DESC) = 1
