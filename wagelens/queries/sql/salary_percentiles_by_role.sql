SELECT
    title_category,
    is_senior,
    count(*) AS postings,
    quantile_cont(salary, 0.1) AS p10,
    quantile_cont(salary, 0.25) AS p25,
    quantile_cont(salary, 0.5) AS p50,
    quantile_cont(salary, 0.75) AS p75,
    quantile_cont(salary, 0.9) AS p90
FROM $kept_postings
GROUP BY ALL
