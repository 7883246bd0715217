-- Raw postings with NaN as null, their real posting date, their load date and their role.
SELECT
    * REPLACE (
        CASE WHEN NOT isnan(min_amount) THEN min_amount END AS min_amount,
        CASE WHEN NOT isnan(max_amount) THEN max_amount END AS max_amount
    ),
    CASE
        WHEN regexp_full_match(date_posted, '\d{4}-\d\d-\d\d') AND date_posted >= '0001'
        THEN try_cast(date_posted AS DATE)
    END AS posted_on,
    make_timestamp(epoch_us(loaded_at))::DATE AS load_date,
    coalesce(contains(lower(title), 'senior'), false)::INT AS is_senior,
    CASE
        WHEN contains(lower(title), 'scientist') THEN 'Scientist'
        WHEN contains(lower(title), 'engineer') THEN 'Engineer'
        WHEN contains(lower(title), 'developer') THEN 'Developer'
        WHEN contains(lower(title), 'analyst') THEN 'Analyst'
        ELSE 'Other'
    END AS title_category
FROM raw_postings
