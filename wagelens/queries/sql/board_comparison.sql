SELECT
    coalesce(site, 'unknown') AS site,
    count(*) AS postings,
    count(DISTINCT job_url) AS listings,
    count(DISTINCT company) AS companies,
    count(*) FILTER (isfinite(min_amount) AND isfinite(max_amount)) / count(*) AS pay_share,
    count(*) FILTER (is_remote) / count(*) AS remote_share,
    count(*) FILTER (posting_id IN (SELECT posting_id FROM $relevant_postings)) / count(*)
        AS relevant_share,
    median(load_date - posted_on) AS median_delay_days
FROM $dated_postings
GROUP BY 1
