SELECT
    posting_id,
    title,
    company,
    coalesce(location, 'San Francisco, CA') AS location,
    coalesce(job_type, 'fulltime') AS job_type,
    coalesce(date_posted, '2024-02-10') AS date_posted,
    coalesce(is_remote, false) AS is_remote,
    coalesce(num_urgent_words, 0) AS num_urgent_words,
    benefits,
    description,
    salary AS avg_salary_yearly,
    is_senior,
    title_category
FROM $kept_postings
