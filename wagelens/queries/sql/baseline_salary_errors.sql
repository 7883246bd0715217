WITH baselines(baseline) AS (
    VALUES ('overall'), ('role'), ('location'), ('company')
), grouped AS (
    UNPIVOT (
        SELECT
            avg_salary_yearly AS salary, '' AS overall, title_category || is_senior AS role,
            location, company
        FROM $curate_postings
    ) ON COLUMNS(* EXCLUDE (salary)) INTO NAME baseline VALUE level_name
), errors AS (
    SELECT
        baseline,
        salary,
        salary - coalesce(
            avg(salary) OVER (
                PARTITION BY baseline, level_name
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
            ),
            avg(salary) OVER (
                PARTITION BY baseline
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
            )
        ) AS miss
    FROM grouped
)
SELECT baseline, count(salary) AS postings, sqrt(avg(miss ** 2)) AS rmse, avg(abs(miss)) AS mae
FROM baselines LEFT JOIN errors USING (baseline)
GROUP BY baseline
