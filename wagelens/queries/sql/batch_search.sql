SELECT
    request_id,
    posting_id,
    site,
    row_number() OVER (
        PARTITION BY request_id, site ORDER BY posted_on DESC, posting_id
    )::INT AS site_rank
FROM $fitting_postings
WHERE make_timestamp(epoch_us(requested_at))::DATE - posted_on BETWEEN 0 AND ceil(hours_old / 24)
QUALIFY site_rank <= results_wanted
