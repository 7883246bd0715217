SELECT * EXCLUDE (loaded_at, posted_on, load_date, is_senior, title_category) FROM $dated_postings
