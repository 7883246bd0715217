-- Every pair of a distinct request and a posting that fits its sites, location and term.
SELECT
    request_id, requested_at, posting_id, site, posted_on, loaded_at,
    coalesce(results_wanted, 100) AS results_wanted,
    coalesce(hours_old, 200) AS hours_old
FROM (SELECT DISTINCT * FROM search_requests) AS request
JOIN $dated_postings AS posting
    ON posting.location = coalesce(request.location, 'San Francisco, CA')
WHERE contains(lower(title), lower(coalesce(search_term, 'data analyst')))
    AND list_contains(
        coalesce(site_name, ['indeed', 'linkedin', 'zip_recruiter', 'glassdoor']), site
    )
