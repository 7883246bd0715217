SELECT
    posting_id,
    row_number() OVER (PARTITION BY site ORDER BY posted_on DESC, posting_id)::INT AS site_rank,
    * EXCLUDE (posting_id, loaded_at, posted_on, load_date, is_senior, title_category)
FROM $dated_postings
WHERE site IN ('indeed', 'linkedin', 'zip_recruiter', 'glassdoor')
    AND contains(lower(title), 'data analyst')
    AND location = 'San Francisco, CA'
    AND DATE '2024-06-30' - posted_on BETWEEN 0 AND 9
QUALIFY site_rank <= 100
