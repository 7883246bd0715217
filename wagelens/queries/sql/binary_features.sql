WITH vocabulary AS $fit_vocabulary, known AS (
    SELECT posting_id, list_sort(list(DISTINCT term_index)) AS term_indexes
    FROM (SELECT posting_id, unnest(words) AS term FROM $tokenize_descriptions)
    JOIN vocabulary USING (term)
    GROUP BY posting_id
)
SELECT
    posting_id,
    (SELECT count(*) FROM vocabulary)::INT AS vector_size,
    coalesce(term_indexes, []) AS term_indexes
FROM $kept_postings LEFT JOIN known USING (posting_id)
