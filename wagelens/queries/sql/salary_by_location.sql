SELECT
    coalesce(kept.location, 'San Francisco, CA') AS location,
    count(*) AS postings,
    count(*) FILTER (kept.location IS NULL) AS defaulted_postings,
    count(DISTINCT company) AS companies,
    avg(salary) AS average_salary,
    count(*) FILTER (is_remote) / count(*) AS remote_share
FROM $kept_postings AS kept
GROUP BY 1
