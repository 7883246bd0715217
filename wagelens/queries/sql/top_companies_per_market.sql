SELECT
    location,
    title_category,
    company,
    count(*) AS postings,
    avg(avg_salary_yearly) AS average_salary,
    row_number() OVER (
        PARTITION BY location, title_category
        ORDER BY round(avg(avg_salary_yearly), 2) DESC, company
    )::INT AS pay_rank
FROM $curate_postings
GROUP BY location, title_category, company
QUALIFY pay_rank <= 5
