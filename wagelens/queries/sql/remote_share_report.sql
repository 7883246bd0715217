WITH counts(label, postings) AS (
    SELECT 'Remote Jobs', count(*) FROM raw_postings WHERE is_remote
    UNION ALL
    SELECT 'Non-Remote Jobs', count(*) FROM raw_postings WHERE is_remote IS NOT TRUE
), totals AS (
    SELECT *, nullif(sum(postings) OVER (), 0) AS total FROM counts
)
SELECT label, postings, (2000 * postings + total) // (2 * total) / 10 AS pct FROM totals
