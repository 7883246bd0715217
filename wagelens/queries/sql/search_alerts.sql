SELECT
    request_id,
    count(*) AS alerts,
    min(loaded_at) AS first_alert_at,
    max(loaded_at) AS last_alert_at
FROM $fitting_postings
WHERE loaded_at >= requested_at AND loaded_at < requested_at + INTERVAL 168 HOURS
GROUP BY request_id
