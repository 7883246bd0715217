"""Posting search and export queries."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wagelens.operators.search import DEFAULT_SEARCH, Search, run_search_requests
from wagelens.plans.exporting import export_postings, export_search
from wagelens.queries.inputs import raw_postings
from wagelens.sources.tables import read_table
from wagelens.workspace import resolve_output_folder

DEFAULT_SEARCH_DAY = dt.date(2024, 6, 30)


def search_export_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    search: Search = DEFAULT_SEARCH,
    day: dt.date = DEFAULT_SEARCH_DAY,
) -> DataFrame:
    """Run a job search over the stored postings and export the results as CSV."""
    export_dir = f"{resolve_output_folder(spark, output_dir)}/search_hits"
    return export_search(raw_postings(spark, data_dir), export_dir, day, search)


def export_postings_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the full raw table as CSV and read it back losslessly."""
    export_dir = f"{resolve_output_folder(spark, output_dir)}/postings_csv"
    return export_postings(raw_postings(spark, data_dir), export_dir)


def batch_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every logged search request against the stored postings and return the results."""
    requests_df = read_table(spark, data_dir, "search_requests")
    return run_search_requests(requests_df, raw_postings(spark, data_dir))
