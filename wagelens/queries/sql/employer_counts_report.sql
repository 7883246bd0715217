SELECT employer, list_order, count(posting_id) AS postings
FROM (
    VALUES
        ('Facebook/Meta', 1, 'facebook|meta'),
        ('Apple', 2, 'apple'),
        ('Amazon', 3, 'amazon'),
        ('Netflix', 4, 'netflix'),
        ('Google', 5, 'google')
) AS employers(employer, list_order, pattern)
LEFT JOIN raw_postings ON regexp_matches(lower(company), pattern)
GROUP BY ALL
