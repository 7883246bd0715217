SELECT
    posting_id, job_url, title, company, location, pay_interval, min_amount,
    is_remote IS TRUE AS is_remote
FROM $dated_postings
WHERE job_type = 'fulltime'
    AND (pay_interval = 'yearly' AND min_amount >= 100000
        OR pay_interval = 'hourly' AND min_amount >= 50)
