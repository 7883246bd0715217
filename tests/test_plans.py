"""Tests for physical plan properties that determine how jobs scale to very large tables."""

import datetime as dt
import re

import pytest

from tests.support import sample_dir
from wagelens.operators import reports
from wagelens.operators.curation import curate
from wagelens.operators.search import search_postings
from wagelens.queries import companies, ingest, listings, market, salaries, search
from wagelens.queries.inputs import curated_postings, raw_postings
from wagelens.sources.tables import read_raw


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_curation_is_single_filtered_scan_without_shuffle(spark, plan_of):
    plan = plan_of(curated_postings(spark, sample_dir("sf0.001")))
    assert "Exchange" not in plan and "emails" not in plan
    assert re.search(
        r"PushedFilters: .*IsNotNull\(description\).*Not\(In\(company", plan
    )


@pytest.mark.parametrize(
    ("report", "columns"),
    [
        (reports.remote_share, "is_remote:boolean"),
        (reports.employer_counts, "company:string"),
        (
            reports.relevant_share,
            "job_type:string,pay_interval:string,min_amount:double",
        ),
    ],
)
def test_raw_report_prunes_columns_and_scans_once(spark, plan_of, report, columns):
    plan = plan_of(report(raw_postings(spark, sample_dir("sf0.001"))))
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [columns]


def test_date_and_amount_filters_are_pushed_down_to_parquet_scan(spark, plan_of):
    raw_df = read_raw(spark, f"{sample_dir('sf0.001')}/raw_postings.parquet")
    search_plan = plan_of(search_postings(raw_df, dt.date(2024, 3, 10)))
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(date_posted,2024-03-01\)", search_plan
    )
    assert re.search(r"PushedFilters: .*LessThan\(min_amount", plan_of(curate(raw_df)))


def test_top_n_limits_are_applied_before_shuffle(spark, plan_of):
    data_dir = sample_dir("sf0.001")
    overall_df = reports.top_companies(curated_postings(spark, data_dir))
    per_market_df = companies.top_companies_per_market(spark, data_dir)
    assert "TakeOrderedAndProject" in plan_of(overall_df)
    assert "row_number(), 5, Partial" in plan_of(per_market_df)


@pytest.mark.parametrize(
    "query",
    [
        search.batch_search,
        companies.employer_watchlist,
        market.skill_demand,
        salaries.salary_in_usd,
        listings.board_overlap,
        ingest.landing_schema_drift,
        ingest.scrape_yield,
    ],
)
def test_matching_and_parsing_avoid_nested_loop_joins_and_python_udfs(
    spark, plan_of, query
):
    plan = plan_of(query(spark, sample_dir("sf0.001")))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
