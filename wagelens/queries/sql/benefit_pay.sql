WITH offers AS (
    SELECT salary, [lower(trim(item, ' ')) FOR item IN string_split(benefits, ',')] AS items
    FROM $kept_postings
), flagged AS (
    SELECT benefit, salary, coalesce(list_contains(items, benefit), false) AS is_offered
    FROM offers, (SELECT DISTINCT unnest(items) AS benefit FROM offers)
    WHERE benefit <> ''
)
SELECT
    benefit,
    count(*) FILTER (is_offered) AS postings,
    postings / count(*) AS posting_share,
    avg(salary) FILTER (is_offered) AS salary_with,
    avg(salary) FILTER (NOT is_offered) AS salary_without
FROM flagged
GROUP BY benefit
