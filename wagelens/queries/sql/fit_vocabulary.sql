SELECT
    term,
    (row_number() OVER (ORDER BY count(*) DESC, term) - 1)::INT AS term_index,
    count(*) AS occurrences,
    count(DISTINCT posting_id) AS postings
FROM (SELECT posting_id, unnest(words) AS term FROM $tokenize_descriptions)
GROUP BY term
QUALIFY term_index < 262144
