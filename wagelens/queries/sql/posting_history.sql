WITH changes AS (
    SELECT
        *,
        (title, pay_interval, min_amount, max_amount) IS DISTINCT FROM
            lag((title, pay_interval, min_amount, max_amount))
            OVER (PARTITION BY job_url ORDER BY loaded_at, posting_id) AS is_change
    FROM $dated_postings
    WHERE job_url IS NOT NULL
), numbered AS (
    SELECT
        *,
        (sum(is_change::INT) OVER (PARTITION BY job_url ORDER BY loaded_at, posting_id))::INT
            AS version_no
    FROM changes
)
SELECT
    job_url, version_no, title, pay_interval, min_amount, max_amount,
    min(loaded_at) AS valid_from,
    lead(min(loaded_at)) OVER (PARTITION BY job_url ORDER BY version_no) AS valid_to,
    count(*) AS sightings
FROM numbered
GROUP BY job_url, version_no, title, pay_interval, min_amount, max_amount
