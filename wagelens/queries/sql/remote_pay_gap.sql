SELECT
    title_category,
    is_senior,
    count(*) FILTER (is_remote) AS remote_postings,
    count(*) FILTER (NOT is_remote) AS other_postings,
    avg(avg_salary_yearly) FILTER (is_remote) AS remote_salary,
    avg(avg_salary_yearly) FILTER (NOT is_remote) AS other_salary,
    remote_salary / nullif(other_salary, 0) AS pay_ratio,
    sqrt(
        var_samp(avg_salary_yearly) FILTER (is_remote) / remote_postings
        + var_samp(avg_salary_yearly) FILTER (NOT is_remote) / other_postings
    ) AS std_error
FROM $curate_postings
GROUP BY 1, 2
