-- The raw rows that curation keeps.
SELECT * FROM $paid_postings WHERE NOT is_excluded
