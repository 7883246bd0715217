SELECT
    company,
    count(*) AS postings,
    avg(salary) AS average_salary,
    min(salary) AS min_salary,
    max(salary) AS max_salary
FROM $kept_postings
GROUP BY company
