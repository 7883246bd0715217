WITH RECURSIVE mentions AS MATERIALIZED (
    SELECT posting_id, skill, (SELECT count(*) FROM $kept_postings) AS total FROM $skill_mentions
), skill_sets(posting_id, skills, last_skill, set_size, total) AS (
    SELECT posting_id, skill, skill, 1, total FROM mentions
    UNION ALL
    SELECT posting_id, skills || '|' || skill, skill, set_size + 1, mentions.total
    FROM skill_sets JOIN mentions USING (posting_id)
    WHERE skill > last_skill
    QUALIFY count(*) OVER (PARTITION BY skills, skill) >= greatest(5, mentions.total / 100)
)
SELECT skills, set_size, count(*) AS postings, count(*) / total AS support
FROM skill_sets
WHERE set_size >= 2
GROUP BY skills, set_size, total
