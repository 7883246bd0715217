-- One row per curated posting and skill that it mentions.
SELECT DISTINCT posting_id, title_category, salary, skill
FROM (SELECT *, lower(description) AS wording FROM $kept_postings)
JOIN skill_terms ON CASE WHEN contains(wording, lower(phrase)) THEN regexp_matches(
    wording, '(\A|[^a-z0-9])' || regexp_escape(lower(phrase)) || '([^a-z0-9]|\z)'
) END
WHERE skill <> '' AND phrase <> ''
