SELECT employer, posting_id, company, title, location, is_remote IS TRUE AS is_remote
FROM (SELECT employer FROM $employer_counts_report)
JOIN raw_postings ON regexp_matches(lower(company), replace(lower(employer), '/', '|'))
