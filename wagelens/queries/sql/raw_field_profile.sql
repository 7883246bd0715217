WITH texts AS (
    SELECT coalesce(site, 'unknown') AS board, COLUMNS(* EXCLUDE (posting_id))::TEXT
    FROM (
        SELECT * REPLACE (min_amount + 0 AS min_amount, max_amount + 0 AS max_amount)
        FROM $export_postings_csv
    )
)
SELECT
    board AS site,
    field_name,
    count(*) AS postings,
    count(*) - count(cell) AS null_count,
    count(*) FILTER (regexp_full_match(cell, '[ \t\n\r]*')) AS blank_count,
    count(DISTINCT cell) AS distinct_count
FROM texts UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (board))))
GROUP BY board, field_name
