-- Postings under the trimmed, lower-cased company, title and location that identify a vacancy.
SELECT
    lower(trim(company, ' ')) AS company,
    lower(trim(title, ' ')) AS title,
    lower(trim(location, ' ')) AS location,
    site, job_url, posted_on
FROM $dated_postings
WHERE trim(company, ' ') <> '' AND trim(title, ' ') <> '' AND trim(location, ' ') <> ''
