WITH companies AS (
    SELECT
        company,
        is_excluded,
        count(*) AS postings,
        avg(salary) AS average_salary,
        quantile_cont(avg(salary), 0.25) OVER () AS low,
        quantile_cont(avg(salary), 0.75) OVER () AS high
    FROM $paid_postings
    GROUP BY company, is_excluded
)
SELECT
    company,
    postings,
    average_salary,
    if(average_salary > high, 'high', 'low') AS direction,
    is_excluded AS already_excluded
FROM companies
WHERE average_salary NOT BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low)
