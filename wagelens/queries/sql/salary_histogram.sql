WITH banded AS (
    SELECT
        title_category,
        (least(greatest(floor(round(salary, 2) / 10000), 0), 50) * 10000)::INT AS band
    FROM $kept_postings
)
SELECT
    title_category,
    band_start::INT AS band_start,
    count(*) FILTER (band = band_start) AS postings,
    count(*) FILTER (band <= band_start) / count(*) AS cumulative_share
FROM (SELECT *, unnest(generate_series(0, 500000, 10000)) AS band_start FROM banded)
GROUP BY 1, 2
