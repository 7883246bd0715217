SELECT
    posting_id,
    loaded_at,
    min(loaded_at) OVER listing AS first_loaded_at,
    count(*) OVER listing AS sightings,
    * EXCLUDE (posting_id, loaded_at, posted_on, load_date, is_senior, title_category)
FROM $dated_postings
WINDOW listing AS (PARTITION BY job_url, CASE WHEN job_url IS NULL THEN posting_id END)
QUALIFY row_number() OVER (listing ORDER BY loaded_at DESC, posting_id DESC) = 1
