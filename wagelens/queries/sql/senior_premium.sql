WITH sides AS (
    SELECT
        title_category,
        count(*) AS postings,
        avg(salary) FILTER (is_senior = 1) AS senior,
        avg(salary) FILTER (is_senior = 0) AS other
    FROM $kept_postings
    GROUP BY title_category, company
)
SELECT
    title_category,
    count(*) AS companies,
    sum(postings)::BIGINT AS postings,
    avg(senior / other) AS mean_ratio,
    median(senior / other) AS median_ratio
FROM sides
WHERE senior > 0 AND other > 0
GROUP BY title_category
