WITH amounts AS (
    SELECT
        *,
        CASE WHEN isfinite(min_amount) THEN min_amount END AS low,
        CASE WHEN isfinite(max_amount) THEN max_amount END AS high
    FROM $dated_postings
), checks AS (
    SELECT
        posting_id,
        coalesce(job_url, '') = '' AS missing_url,
        date_posted IS NOT NULL AND posted_on IS NULL AS bad_date,
        posted_on > load_date AS future_date,
        (low IS NULL) <> (high IS NULL) AS half_range,
        low > high AS swapped_range,
        low <= 0 OR high <= 0 AS nonpositive_pay,
        (low < 1000 OR high < 1000) AND pay_interval IS DISTINCT FROM 'hourly' AS assumed_hourly,
        pay_interval NOT IN ('yearly', 'hourly') AS unconverted_interval,
        currency <> 'USD' AS foreign_currency
    FROM amounts
)
SELECT posting_id, rule_name
FROM (UNPIVOT checks ON COLUMNS(* EXCLUDE (posting_id)) INTO NAME rule_name VALUE is_broken)
WHERE is_broken
