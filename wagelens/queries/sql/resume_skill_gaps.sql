WITH asked AS (
    SELECT * FROM $skill_mentions
), known AS (
    SELECT resume_id, skill
    FROM resumes JOIN skill_terms ON regexp_matches(
        lower(resume_text), '(\A|[^a-z0-9])' || regexp_escape(lower(phrase)) || '([^a-z0-9]|\z)'
    )
    WHERE phrase <> ''
), market AS (
    SELECT skill, count(*) AS market_postings, avg(salary) AS market_salary FROM asked GROUP BY skill
), wanted AS (
    SELECT resume_id, skill, count(*) AS matches
    FROM $resume_matches JOIN asked USING (posting_id)
    GROUP BY resume_id, skill
)
SELECT
    resume_id,
    skill,
    matches,
    market_postings,
    market_salary,
    row_number() OVER (
        PARTITION BY resume_id ORDER BY matches DESC, market_postings DESC, skill
    )::INT AS gap_rank
FROM wanted ANTI JOIN known USING (resume_id, skill) JOIN market USING (skill)
