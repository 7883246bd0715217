WITH market AS (
    SELECT
        posting_id,
        salary,
        count(*) OVER () AS total,
        avg(salary) OVER () AS mean,
        var_pop(salary) OVER () AS variance
    FROM $kept_postings
), uses AS (
    SELECT DISTINCT posting_id, unnest(words) AS term FROM $tokenize_descriptions
)
SELECT
    term,
    count(*) AS postings,
    avg(salary) AS average_salary,
    sum(salary - mean) / total
        / nullif(sqrt(variance * postings / total * (1 - postings / total)), 0) AS correlation
FROM uses JOIN market USING (posting_id)
WHERE term <> ''
GROUP BY term, total, variance
HAVING count(*) >= 5
