SELECT
    job_url,
    first(round(salary, 2) ORDER BY loaded_at, posting_id) AS first_salary,
    last(round(salary, 2) ORDER BY loaded_at, posting_id) AS last_salary,
    max(loaded_at) AS last_loaded_at,
    count(*) AS sightings
FROM $kept_postings
WHERE job_url IS NOT NULL
GROUP BY job_url
HAVING first_salary <> last_salary
