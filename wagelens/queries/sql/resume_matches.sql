WITH candidates AS (
    SELECT min(posting_id) AS id, description AS wording FROM $kept_postings GROUP BY description
), counts AS (
    SELECT is_resume, id, term, count(*) AS uses
    FROM (
        SELECT is_resume, id, unnest(regexp_split_to_array(lower(wording), '[\s\v]')) AS term
        FROM (
            SELECT false AS is_resume, id, wording FROM candidates
            UNION ALL
            SELECT true, resume_id, resume_text FROM resumes
        )
    )
    WHERE term <> ''
    GROUP BY ALL
), rarities AS (
    SELECT term, ln(((SELECT count(*) FROM candidates) + 1) / (count(*) + 1)) AS rarity
    FROM counts
    WHERE NOT is_resume
    GROUP BY term
), vectors AS (
    SELECT
        is_resume,
        id,
        term,
        uses * rarity / sqrt(sum((uses * rarity) ** 2) OVER (PARTITION BY is_resume, id)) AS weight
    FROM counts JOIN rarities USING (term)
    WHERE rarity > 0
)
SELECT
    seeker.id AS resume_id,
    posting.id AS posting_id,
    sum(seeker.weight * posting.weight) AS similarity,
    row_number() OVER (
        PARTITION BY seeker.id ORDER BY round(similarity, 9) DESC, posting.id
    )::INT AS match_rank
FROM vectors AS seeker JOIN vectors AS posting USING (term)
WHERE seeker.is_resume AND NOT posting.is_resume
GROUP BY seeker.id, posting.id
QUALIFY match_rank <= 10
