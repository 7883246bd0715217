SELECT
    skill,
    title_category,
    count(*) AS postings,
    count(*) / role_size AS category_share,
    avg(salary) AS average_salary
FROM $skill_mentions
JOIN (SELECT title_category, count(*) AS role_size FROM $kept_postings GROUP BY ALL)
    USING (title_category)
GROUP BY skill, title_category, role_size
