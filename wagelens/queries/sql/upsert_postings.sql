WITH stored AS (
    SELECT * EXCLUDE (posting_id, loaded_at, first_loaded_at, sightings), loaded_at AS seen_at
    FROM $latest_postings
    WHERE job_url IS NOT NULL
), landed AS (
    SELECT * EXCLUDE (file_id, line_no, arrived_at, file_is_clean), arrived_at AS seen_at
    FROM $landed_postings
    WHERE file_is_clean AND job_url IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY job_url ORDER BY arrived_at DESC, file_id DESC, line_no DESC
    ) = 1
), alike AS (
    SELECT * EXCLUDE (seen_at) FROM stored INTERSECT SELECT * EXCLUDE (seen_at) FROM landed
), outcomes AS (
    SELECT
        job_url,
        CASE
            WHEN stored.seen_at IS NULL THEN 'inserted'
            WHEN landed.seen_at IS NULL THEN 'untouched'
            WHEN landed.seen_at <= stored.seen_at THEN 'stale'
            WHEN job_url IN (SELECT job_url FROM alike) THEN 'refreshed'
            ELSE 'updated'
        END AS outcome
    FROM stored FULL JOIN landed USING (job_url)
)
SELECT * FROM stored JOIN outcomes USING (job_url) WHERE outcome IN ('untouched', 'stale')
UNION ALL
SELECT * FROM landed JOIN outcomes USING (job_url) WHERE outcome NOT IN ('untouched', 'stale')
