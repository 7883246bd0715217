SELECT
    field_name,
    json_type,
    count(*) AS line_count,
    count(DISTINCT file_id) AS file_count,
    min(arrived_at) AS first_seen,
    max(arrived_at) AS last_seen,
    field_name IN (
        'job_url', 'site', 'title', 'company', 'company_url', 'location', 'job_type', 'date_posted',
        'interval', 'min_amount', 'max_amount', 'currency', 'is_remote', 'num_urgent_words',
        'benefits', 'emails', 'description'
    ) AS in_schema
FROM $landed_values
GROUP BY field_name, json_type
