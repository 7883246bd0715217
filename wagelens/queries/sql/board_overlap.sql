WITH offered AS (
    SELECT DISTINCT site, (company, title, location) AS vacancy
    FROM $vacancy_postings
    WHERE site IS NOT NULL
)
SELECT
    own.site,
    boards.site AS other_site,
    count(*) AS vacancies,
    count(other.site) AS shared_vacancies,
    shared_vacancies / vacancies AS shared_share
FROM offered AS own
JOIN (SELECT DISTINCT site FROM offered) AS boards ON boards.site <> own.site
LEFT JOIN offered AS other ON other.site = boards.site AND other.vacancy = own.vacancy
GROUP BY 1, 2
