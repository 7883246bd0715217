SELECT
    company,
    count(*) AS postings,
    avg(salary) AS average_salary,
    max(loaded_at) AS last_loaded_at
FROM $kept_postings
GROUP BY company
