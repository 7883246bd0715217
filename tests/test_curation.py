"""Tests for the salary, title and report rules against hand-computed expected values."""

import math

from pyspark.sql import functions as F

from tests.support import posting_with_salary, create_raw_df, to_sorted_tuples
from wagelens.operators import reports
from wagelens.operators.curation import CurationRules, conform_to_schema, curate
from wagelens.schema import POSTING_SCHEMA, SALARY

# (pay_interval, min_amount, max_amount, curated salary or None if dropped, is relevant)
PAY_CASES = [
    ("yearly", 100_000.0, 140_000.0, 120_000, True),
    ("yearly", 99_999.0, 140_001.0, 120_000, False),
    ("hourly", 50.0, 70.0, 124_800, True),
    ("hourly", 49.5, 70.5, 124_800, False),
    (None, 40.0, 60.0, 104_000, False),
    ("yearly", 999.0, 2_001.0, 3_120_000, False),
    ("yearly", 1_000.0, 2_000.0, 1_500, False),
    ("hourly", 1_000.0, 2_000.0, 3_120_000, True),
    ("Hourly", 1_000.0, 2_000.0, 1_500, False),
    ("monthly", 5_000.0, 7_000.0, 6_000, False),
    ("yearly", 120_000.0, None, None, True),
    ("yearly", None, 90_000.0, None, False),
    ("yearly", math.nan, 90_000.0, None, False),
    ("yearly", math.inf, 90_000.0, None, True),
]
TITLE_CASES = [
    ("SENIOR Data Scientist", 1, "Scientist"),
    ("Engineer / Scientist", 0, "Scientist"),
    ("Developer, Engineering Tools", 0, "Engineer"),
    ("Sr. Developer Analyst", 0, "Developer"),
    ("Seniority Analyst", 1, "Analyst"),
    ("Product Manager", 0, "Other"),
    (None, 0, "Other"),
]


def test_yearly_salary_and_relevance(spark):
    fields = ("pay_interval", "min_amount", "max_amount")
    raw_df = create_raw_df(
        spark, (dict(zip(fields, case, strict=False)) for case in PAY_CASES)
    )
    expected_salaries = [
        (i, case[3]) for i, case in enumerate(PAY_CASES) if case[3] is not None
    ]
    expected_relevant_ids = [(i,) for i, case in enumerate(PAY_CASES) if case[4]]
    assert to_sorted_tuples(curate(raw_df), "posting_id", SALARY) == expected_salaries
    assert (
        to_sorted_tuples(reports.relevant_postings(raw_df), "posting_id")
        == expected_relevant_ids
    )


def test_derives_seniority_and_category_from_title(spark):
    curated_df = curate(
        create_raw_df(spark, ({"title": title} for title, *_ in TITLE_CASES))
    )
    assert set(
        to_sorted_tuples(curated_df, "title", "is_senior", "title_category")
    ) == set(TITLE_CASES)


def test_fills_nulls_but_preserves_empty_strings(spark):
    string_columns = ("location", "job_type", "date_posted")
    raw_df = create_raw_df(
        spark, [dict.fromkeys(string_columns, None), dict.fromkeys(string_columns, "")]
    )
    assert to_sorted_tuples(
        curate(raw_df), "posting_id", *string_columns, "is_remote", "num_urgent_words"
    ) == [
        (0, "San Francisco, CA", "fulltime", "2024-02-10", False, 0),
        (1, "", "", "", False, 0),
    ]


def test_drops_excluded_companies_and_null_company_or_description(spark):
    rows = [
        {"company": name} for name in ("Prophecy Games", "prophecy games", None, "")
    ]
    raw_df = create_raw_df(spark, [*rows, {"description": None}, {"description": ""}])
    assert to_sorted_tuples(curate(raw_df), "posting_id") == [(1,), (3,), (5,)]


def test_applies_custom_curation_rules(spark):
    rules = CurationRules(
        hours_per_year=1000,
        hourly_below=100,
        senior_word="Lead",
        categories=["Nurse"],
        defaults={"location": "Anywhere"},
        excluded_companies=["Acme"],
    )
    nurse_posting = posting_with_salary(
        50, title="LEAD nurse", location=None, company="A"
    )
    rows = [nurse_posting, posting_with_salary(500, company="B"), {}]
    columns = (SALARY, "is_senior", "title_category", "location")
    assert to_sorted_tuples(curate(create_raw_df(spark, rows), rules), *columns) == [
        (500, 0, "Other", "San Francisco, CA"),
        (50_000, 1, "Nurse", "Anywhere"),
    ]


def test_conform_to_schema_casts_renames_and_adds_missing_columns(spark):
    source_df = spark.createDataFrame(
        [("a1", "hourly", "12.5", math.nan, "many")],
        ["_id", "interval", "min_amount", "max_amount", "num_urgent_words"],
    )
    conformed_df = conform_to_schema(source_df)
    assert conformed_df.schema == POSTING_SCHEMA
    non_null_fields = {
        name: value
        for name, value in conformed_df.first().asDict().items()
        if value is not None
    }
    assert non_null_fields == {"pay_interval": "hourly", "min_amount": 12.5}


def test_posting_can_match_multiple_employers(spark):
    companies = ["Pineapple Metals", "Facebook (Meta)", "NETFLIX", None]
    counts_df = reports.employer_counts(
        create_raw_df(spark, ({"company": name} for name in companies))
    )
    assert to_sorted_tuples(counts_df, "list_order", "employer", "postings") == [
        (1, "Facebook/Meta", 2),
        (2, "Apple", 1),
        (3, "Amazon", 0),
        (4, "Netflix", 1),
        (5, "Google", 0),
    ]


def test_percentages_round_half_up(spark):
    raw_df = create_raw_df(
        spark, [{"is_remote": True}, {"is_remote": False}, *[{}] * 14]
    )
    shares = to_sorted_tuples(reports.remote_share(raw_df))
    assert shares == [("Non-Remote Jobs", 15, 93.8), ("Remote Jobs", 1, 6.3)]


def test_top_companies_rounds_means_to_cents_and_breaks_ties_by_name(spark):
    rows = [
        posting_with_salary(5000.004, company="B"),
        posting_with_salary(5000.001, company="A"),
        posting_with_salary(4000, company="C"),
    ]
    top_companies_df = reports.top_companies(
        curate(create_raw_df(spark, rows)), limit=2
    )
    assert to_sorted_tuples(top_companies_df, "pay_rank", "company") == [
        (1, "A"),
        (2, "B"),
    ]


def test_duplicated_input_doubles_counts_and_preserves_means(spark):
    raw_df = create_raw_df(
        spark,
        [
            posting_with_salary(5000),
            posting_with_salary(8000),
            posting_with_salary(9000, company="B"),
        ],
    )
    expected_df = reports.salary_by_company(curate(raw_df)).withColumn(
        "postings", 2 * F.col("postings")
    )
    assert to_sorted_tuples(
        reports.salary_by_company(curate(raw_df.union(raw_df)))
    ) == to_sorted_tuples(expected_df)
