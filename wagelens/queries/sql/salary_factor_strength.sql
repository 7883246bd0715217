WITH factors(factor) AS (
    VALUES ('title_category'), ('is_senior'), ('is_remote'), ('job_type'), ('location'),
        ('company'), ('num_urgent_words')
), levels AS (
    UNPIVOT (
        SELECT
            avg_salary_yearly AS salary, title_category, is_senior::TEXT AS is_senior,
            is_remote::TEXT AS is_remote, job_type, location, company,
            num_urgent_words::TEXT AS num_urgent_words
        FROM $curate_postings
    ) ON COLUMNS(* EXCLUDE (salary)) INTO NAME factor VALUE level_name
), means AS (
    SELECT
        *,
        avg(salary) OVER (PARTITION BY factor, level_name) AS level_mean,
        avg(salary) OVER (PARTITION BY factor) AS mean
    FROM levels
)
SELECT
    factor,
    count(DISTINCT level_name) AS level_count,
    CASE
        WHEN min(salary) < max(salary)
        THEN sum((level_mean - mean) ** 2) / sum((salary - mean) ** 2)
    END AS explained_share
FROM factors LEFT JOIN means USING (factor)
GROUP BY factor
