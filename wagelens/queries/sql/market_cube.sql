SELECT
    title_category, is_senior, is_remote, job_type,
    count(*) AS postings,
    count(DISTINCT company) AS companies,
    avg(avg_salary_yearly) AS average_salary
FROM $curate_postings
GROUP BY CUBE (title_category, is_senior, is_remote, job_type)
HAVING count(*) > 0
