SELECT period_start, title_category, count(*) AS postings, avg(salary) AS average_salary
FROM (SELECT *, posted_on - unnest(range(7))::INT AS period_start FROM $kept_postings)
WHERE posted_on IS NOT NULL
GROUP BY ALL
