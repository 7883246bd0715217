SELECT 'remote' AS report, label, postings FROM $remote_share_report
UNION ALL
SELECT 'employer', employer, postings FROM $employer_counts_report
UNION ALL
SELECT 'relevant', label, postings FROM $relevant_share_report
