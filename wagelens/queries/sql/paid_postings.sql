-- Postings with a pay range, a description and a company, before any default is filled in.
SELECT
    *,
    (min_amount + max_amount) / 2
        * if(min_amount < 1000 OR max_amount < 1000 OR pay_interval = 'hourly', 2080, 1) AS salary,
    company IN ('Prophecy Games', 'Exhibit Experience', 'Trucadence LLC') AS is_excluded
FROM $dated_postings
WHERE isfinite(min_amount) AND isfinite(max_amount)
    AND description IS NOT NULL AND company IS NOT NULL
