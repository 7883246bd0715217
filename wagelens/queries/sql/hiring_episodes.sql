WITH gaps AS (
    SELECT
        *,
        posted_on - lag(posted_on) OVER (PARTITION BY company, title, location ORDER BY posted_on)
            AS gap
    FROM $vacancy_postings
    WHERE posted_on IS NOT NULL
), numbered AS (
    SELECT
        *,
        count(*) FILTER (gap > 30) OVER (PARTITION BY company, title, location ORDER BY posted_on)
            AS episode
    FROM gaps
)
SELECT
    company, title, location,
    min(posted_on) AS first_posted,
    max(posted_on) AS last_posted,
    count(*) AS postings,
    count(DISTINCT job_url) AS listings
FROM numbered
GROUP BY company, title, location, episode
