SELECT title, is_senior, title_category, count(*) AS postings
FROM $dated_postings
WHERE title IS NOT NULL
GROUP BY ALL
