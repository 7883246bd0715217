SELECT
    company,
    avg(salary) AS average_salary,
    row_number() OVER (ORDER BY round(avg(salary), 2) DESC, company)::INT AS pay_rank
FROM $kept_postings
GROUP BY company
QUALIFY pay_rank <= 20
