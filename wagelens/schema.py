"""Schemas for job postings and for the tables that the jobs read and write."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

SALARY = "avg_salary_yearly"
AMOUNT_COLUMNS = ("min_amount", "max_amount")


def _struct(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


# The 17 fields that a job board scraper emits for a posting, in file order.
POSTING_SCHEMA = _struct(
    job_url=StringType(),
    site=StringType(),
    title=StringType(),
    company=StringType(),
    company_url=StringType(),
    location=StringType(),
    job_type=StringType(),
    date_posted=StringType(),
    pay_interval=StringType(),
    min_amount=DoubleType(),
    max_amount=DoubleType(),
    currency=StringType(),
    is_remote=BooleanType(),
    num_urgent_words=IntegerType(),
    benefits=StringType(),
    emails=StringType(),
    description=StringType(),
)
POSTING_COLUMNS = tuple(POSTING_SCHEMA.names)

# Maps each column to its field name in CSV and JSON files. Tables avoid the SQL keyword `interval`.
SOURCE_KEY_BY_COLUMN = {name: name for name in POSTING_COLUMNS} | {
    "pay_interval": "interval"
}

RAW_POSTINGS_SCHEMA = StructType(
    [*_struct(posting_id=LongType(), loaded_at=TimestampType()), *POSTING_SCHEMA]
)

CURATED_POSTINGS_SCHEMA = _struct(
    posting_id=LongType(),
    title=StringType(),
    company=StringType(),
    location=StringType(),
    job_type=StringType(),
    date_posted=StringType(),
    is_remote=BooleanType(),
    num_urgent_words=IntegerType(),
    benefits=StringType(),
    description=StringType(),
    avg_salary_yearly=DoubleType(),
    is_senior=IntegerType(),
    title_category=StringType(),
)

INPUT_TABLE_SCHEMAS = {
    "raw_postings": RAW_POSTINGS_SCHEMA,
    "landing_lines": _struct(
        file_id=LongType(),
        line_no=LongType(),
        arrived_at=TimestampType(),
        line_text=StringType(),
    ),
    "scrape_files": _struct(
        scrape_id=LongType(),
        request_id=LongType(),
        scraped_at=TimestampType(),
        csv_text=StringType(),
    ),
    "search_requests": _struct(
        request_id=LongType(),
        requested_at=TimestampType(),
        site_name=ArrayType(StringType()),
        search_term=StringType(),
        location=StringType(),
        results_wanted=IntegerType(),
        hours_old=IntegerType(),
        country_indeed=StringType(),
        full_description=BooleanType(),
    ),
    "resumes": _struct(resume_id=LongType(), resume_text=StringType()),
    "skill_terms": _struct(skill=StringType(), phrase=StringType()),
    "employer_aliases": _struct(employer=StringType(), name_fragment=StringType()),
    "exchange_rates": _struct(
        currency=StringType(), rate_date=DateType(), usd_rate=DoubleType()
    ),
}
