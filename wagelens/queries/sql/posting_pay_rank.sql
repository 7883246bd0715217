SELECT
    posting_id,
    count(*) OVER peer_group AS peers,
    (rank() OVER (peer_group ORDER BY round(avg_salary_yearly, 2)) - 1) / peers AS share_paid_less,
    median(round(avg_salary_yearly, 2)) OVER peer_group AS peer_median
FROM $curate_postings
WINDOW peer_group AS (PARTITION BY title_category, is_senior, location)
