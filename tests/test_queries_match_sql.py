"""Check that every query with a SQL equivalent returns the same result as DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor
from importlib.resources import files

import pytest

from tests.support import LARGE_SCALE_CONF, assert_matches_sql, sample_dir, settings
from wagelens.queries import sql
from wagelens.queries.catalog import all_queries

QUERIES = all_queries()
SQL_NAMES_BY_QUERY = {
    name: name for name in QUERIES if files(sql).joinpath(f"{name}.sql").is_file()
} | {
    "stream_curate_postings": "curate_postings",
    "stream_raw_reports": "raw_report_counts",
    "stream_company_salary": "live_company_salary",
    "stream_sliding_salary": "sliding_salary",
    "stream_pay_changes": "pay_changes",
    "stream_search_alerts": "search_alerts",
}


def check(spark, name: str, data_dir: str) -> None:
    assert_matches_sql(
        QUERIES[name](spark, data_dir),
        sql.load_statement(SQL_NAMES_BY_QUERY[name]),
        data_dir,
    )


@pytest.fixture(scope="module", params=["sample tables", "odd rows", "empty tables"])
def checks(request, spark, odd_dir, empty_dir) -> dict[str, Future]:
    """Run all comparisons on one dataset concurrently, since each leaves most cores idle.

    The edge-case dataset also runs with broadcast joins disabled and a non-UTC session time zone.
    """
    data_dir, conf_overrides = {
        "sample tables": (sample_dir("sf0.01"), {}),
        "odd rows": (
            odd_dir,
            LARGE_SCALE_CONF | {"spark.sql.session.timeZone": "America/Los_Angeles"},
        ),
        "empty tables": (empty_dir, {}),
    }[request.param]
    with settings(spark, conf_overrides), ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(check, spark, name, data_dir)
            for name in SQL_NAMES_BY_QUERY
        }


@pytest.mark.parametrize("name", SQL_NAMES_BY_QUERY)
def test_query_matches_reference_sql(checks, name):
    checks[name].result()
