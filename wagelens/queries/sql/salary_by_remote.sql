SELECT is_remote, count(*) AS postings, avg(avg_salary_yearly) AS average_salary
FROM $curate_postings
GROUP BY is_remote
