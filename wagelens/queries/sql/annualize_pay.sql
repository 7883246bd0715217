WITH amounts AS (
    SELECT
        posting_id,
        CASE WHEN isfinite(min_amount) THEN min_amount END AS low,
        CASE WHEN isfinite(max_amount) THEN max_amount END AS high,
        coalesce(low < 1000 OR high < 1000 OR pay_interval = 'hourly', false) AS is_hourly
    FROM raw_postings
)
SELECT
    posting_id,
    is_hourly,
    low * if(is_hourly, 2080, 1) AS min_yearly,
    high * if(is_hourly, 2080, 1) AS max_yearly,
    (min_yearly + max_yearly) / 2 AS avg_salary_yearly
FROM amounts
