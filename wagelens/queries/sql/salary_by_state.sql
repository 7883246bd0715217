WITH places AS (
    SELECT
        salary,
        regexp_replace(upper(trim(location, ' ')), ', US\z', '') AS place,
        regexp_full_match(place, '(?s).+, [A-Z]{2}') AS is_known,
        if(is_known, right(place, 2), 'UNKNOWN') AS state,
        if(is_known, left(place, -4), 'UNKNOWN') AS city
    FROM $kept_postings
)
SELECT
    CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS area_level,
    state,
    city,
    count(*) AS postings,
    avg(salary) AS average_salary
FROM places
GROUP BY ROLLUP (state, city)
HAVING count(*) > 0
