SELECT
    employer,
    count(DISTINCT posting_id) AS postings,
    count(DISTINCT posting_id) FILTER (is_remote) AS remote_postings,
    count(DISTINCT company) AS companies
FROM employer_aliases
LEFT JOIN raw_postings ON name_fragment <> '' AND contains(lower(company), lower(name_fragment))
WHERE employer IS NOT NULL
GROUP BY employer
