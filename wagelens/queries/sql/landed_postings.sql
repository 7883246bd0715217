-- The posting fields of every good landing line, and whether its whole file is good.
WITH documents AS (
    SELECT
        file_id,
        line_no,
        map(list(field_name), list(cell)) AS texts,
        map(list(field_name), list(CASE json_type WHEN 'number' THEN cell::DOUBLE END)) AS numbers,
        map(list(field_name), list(CASE json_type WHEN 'boolean' THEN cell::BOOLEAN END)) AS flags
    FROM $landed_values
    GROUP BY file_id, line_no
), landed AS (
    SELECT *, bool_and(status = 'loaded') OVER (PARTITION BY file_id) AS file_is_clean
    FROM $judged_lines
)
SELECT
    file_id, line_no, arrived_at, file_is_clean,
    texts['job_url'] AS job_url,
    texts['site'] AS site,
    texts['title'] AS title,
    texts['company'] AS company,
    texts['company_url'] AS company_url,
    texts['location'] AS location,
    texts['job_type'] AS job_type,
    texts['date_posted'] AS date_posted,
    texts['interval'] AS pay_interval,
    numbers['min_amount'] AS min_amount,
    numbers['max_amount'] AS max_amount,
    texts['currency'] AS currency,
    flags['is_remote'] AS is_remote,
    CASE
        WHEN numbers['num_urgent_words'] % 1 = 0 THEN try_cast(numbers['num_urgent_words'] AS INT)
    END AS num_urgent_words,
    texts['benefits'] AS benefits,
    texts['emails'] AS emails,
    texts['description'] AS description
FROM landed LEFT JOIN documents USING (file_id, line_no)
WHERE status = 'loaded'
