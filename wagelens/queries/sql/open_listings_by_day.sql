WITH listings AS (
    SELECT
        last(title_category ORDER BY loaded_at, posting_id) AS title_category,
        min(load_date) AS opened,
        max(load_date) AS closed
    FROM $dated_postings
    WHERE job_url IS NOT NULL
    GROUP BY job_url
)
SELECT
    market_date,
    title_category,
    count(*) AS open_listings,
    count(*) FILTER (market_date = opened) AS first_seen,
    count(*) FILTER (market_date = closed) AS last_seen
FROM (
    SELECT *, opened + unnest(generate_series(0, closed - opened))::INT AS market_date FROM listings
)
GROUP BY 1, 2
