SELECT
    title_category,
    avg(salary) AS average_salary,
    row_number() OVER (ORDER BY round(avg(salary), 2) DESC, title_category)::INT AS pay_rank
FROM $kept_postings
GROUP BY title_category
