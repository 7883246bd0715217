"""Streaming queries, each of which runs until it has processed all available input.

Rerunning a query with the same ``output_dir`` processes only the files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from wagelens.plans.modeling import save_salary_model
from wagelens.queries.inputs import curated_postings
from wagelens.sources.filesystem import StoragePath
from wagelens.sources.tables import stream_table
from wagelens.streaming import alerts, postings
from wagelens.streaming.live_table import StreamTarget
from wagelens.workspace import resolve_output_folder


def _stream_raw_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "raw_postings")


def _build_stream_target(
    spark: SparkSession, output_dir: str | None, name: str
) -> StreamTarget:
    return StreamTarget(f"{resolve_output_folder(spark, output_dir)}/streams/{name}")


def stream_curate_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Curate postings incrementally as they are loaded, instead of rebuilding the curated table."""
    target = _build_stream_target(spark, output_dir, "curated")
    return postings.curated_postings(
        _stream_raw_postings(spark, data_dir), target
    ).result()


def stream_raw_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the remote, employer and relevance counts as postings arrive."""
    target = _build_stream_target(spark, output_dir, "raw_reports")
    return postings.raw_reports(_stream_raw_postings(spark, data_dir), target).result()


def stream_company_salary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a running posting count and mean pay per company, for use in a live ranking."""
    target = _build_stream_target(spark, output_dir, "company_salaries")
    return postings.company_salaries(
        _stream_raw_postings(spark, data_dir), target
    ).result()


def stream_sliding_salary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track seven-day sliding volume and mean pay per role by posting date, with all late data."""
    target = _build_stream_target(spark, output_dir, "sliding_salaries")
    return postings.sliding_salaries(
        _stream_raw_postings(spark, data_dir), target
    ).result()


def stream_new_listings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit each listing once, deduplicating repeated scrapes and loads."""
    target = _build_stream_target(spark, output_dir, "new_listings")
    return postings.new_listings(_stream_raw_postings(spark, data_dir), target).result()


def stream_pay_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect listings whose advertised pay has changed since they were first seen."""
    target = _build_stream_target(spark, output_dir, "pay_changes")
    return postings.pay_changes(_stream_raw_postings(spark, data_dir), target).result()


def stream_search_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the matching postings that arrive within a one-week alert window for each search."""
    target = _build_stream_target(spark, output_dir, "search_alerts")
    requests_df = stream_table(spark, data_dir, "search_requests")
    return alerts.search_alerts(
        requests_df, _stream_raw_postings(spark, data_dir), target
    ).result()


def stream_score_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict a salary for each incoming posting, using a model trained before the first run."""
    target = _build_stream_target(spark, output_dir, "predictions")
    model_path = f"{target.folder}/model"
    if not StoragePath(spark, target.table_path).exists():
        save_salary_model(curated_postings(spark, data_dir), model_path)
    return postings.predictions(
        _stream_raw_postings(spark, data_dir), model_path, target
    ).result()
