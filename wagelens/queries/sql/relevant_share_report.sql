WITH totals AS (
    SELECT count(*) AS total, (SELECT count(*) FROM $relevant_postings) AS relevant
    FROM raw_postings
), counts(label, postings, total) AS (
    SELECT 'Relevant Jobs', relevant, total FROM totals
    UNION ALL
    SELECT 'Other Jobs', total - relevant, total FROM totals
)
SELECT label, postings, (2000 * postings + total) // nullif(2 * total, 0) / 10 AS pct FROM counts
