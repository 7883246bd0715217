WITH judged AS (
    SELECT
        coalesce(site, 'unknown') AS site,
        CASE
            WHEN NOT coalesce(isfinite(min_amount) AND isfinite(max_amount), false) THEN 'no_salary'
            WHEN description IS NULL THEN 'no_description'
            WHEN company IS NULL THEN 'no_company'
            WHEN company IN ('Prophecy Games', 'Exhibit Experience', 'Trucadence LLC')
                THEN 'excluded_company'
            ELSE 'kept'
        END AS outcome,
        location IS NULL OR job_type IS NULL OR date_posted IS NULL OR is_remote IS NULL
            OR num_urgent_words IS NULL AS has_gap
    FROM raw_postings
)
SELECT
    site,
    outcome,
    count(*) AS postings,
    count(*) / sum(count(*)) OVER (PARTITION BY site) AS site_share,
    count(*) FILTER (outcome = 'kept' AND has_gap) AS filled_postings
FROM judged
GROUP BY site, outcome
