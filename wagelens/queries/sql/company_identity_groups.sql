WITH RECURSIVE named AS (
    SELECT company, lower(trim(company, ' ')) AS name, nullif(company_url, '') AS page
    FROM raw_postings
    WHERE trim(company, ' ') <> ''
), on_pages AS (
    SELECT DISTINCT name, page FROM named
), links AS (
    SELECT DISTINCT one.name, other.name AS linked
    FROM on_pages AS one JOIN on_pages AS other USING (page)
), reach(name, reached) AS (
    SELECT DISTINCT name, name FROM named
    UNION
    SELECT reach.name, linked FROM reach JOIN links ON reached = links.name
), members AS (
    SELECT company, component, count(*) AS postings
    FROM named JOIN (SELECT name, min(reached) AS component FROM reach GROUP BY name) USING (name)
    GROUP BY ALL
)
SELECT
    company,
    first_value(company) OVER (employer ORDER BY postings DESC, company) AS group_name,
    count(*) OVER employer AS group_size,
    (sum(postings) OVER employer)::BIGINT AS group_postings
FROM members
WINDOW employer AS (PARTITION BY component)
