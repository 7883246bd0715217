WITH dated AS (
    SELECT title_category, date_trunc('week', posted_on)::DATE AS week_start, salary
    FROM $kept_postings
    WHERE posted_on IS NOT NULL
)
SELECT
    weeks.title_category,
    weeks.week_start,
    count(*) FILTER (dated.week_start = weeks.week_start) AS postings,
    avg(salary) FILTER (dated.week_start = weeks.week_start) AS average_salary,
    postings - count(*) FILTER (dated.week_start = weeks.week_start - 7) AS postings_change,
    avg(salary) AS salary_4_weeks
FROM (SELECT DISTINCT title_category, week_start FROM dated) AS weeks
JOIN dated
    ON dated.title_category = weeks.title_category
    AND dated.week_start BETWEEN weeks.week_start - 21 AND weeks.week_start
GROUP BY 1, 2
