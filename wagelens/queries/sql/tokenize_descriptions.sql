WITH bodies AS (
    SELECT posting_id, description, regexp_replace(description, '[\s\v]+\z', '') AS body
    FROM $kept_postings
)
SELECT
    posting_id,
    if(description <> '' AND body = '', [], regexp_split_to_array(lower(body), '[\s\v]')) AS words,
    len(words)::INT AS token_count
FROM bodies
