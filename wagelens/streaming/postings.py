"""Streaming queries over raw postings. They share their transformations with the batch jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.functions.dates import parse_iso_date
from wagelens.functions.pay import round_to_cents
from wagelens.operators import market, reports
from wagelens.operators.curation import curate
from wagelens.plans.modeling import score_postings
from wagelens.schema import SALARY
from wagelens.sources.batches import BatchTable, KeyedTable
from wagelens.streaming.live_table import (
    LiveTable,
    StreamTarget,
    append_rows,
    state_on_disk,
    upsert_rows,
    write_batches,
)


def curated_postings(raw_df: DataFrame, target: StreamTarget) -> LiveTable:
    """Append each posting that passes curation to the curated table."""
    return append_rows(curate(raw_df), target)


def predictions(raw_df: DataFrame, model_path: str, target: StreamTarget) -> LiveTable:
    """Append a saved model's salary prediction for each posting that has a description."""
    return append_rows(score_postings(raw_df, model_path), target)


def _report_counts(raw_df: DataFrame) -> DataFrame:
    counters_by_report = {
        "remote": reports.remote_counters(),
        "employer": reports.employer_counters(),
        "relevant": reports.relevance_counters(),
    }
    report_lines = [
        {"report": report, "label": label, "postings": count_expr}
        for report, counters in counters_by_report.items()
        for label, count_expr in counters.items()
    ]
    return reports.aggregate_report_lines(raw_df, report_lines)


def raw_reports(raw_df: DataFrame, target: StreamTarget) -> LiveTable:
    """Maintain the nine counts in the remote, employer and relevance reports."""
    spark = raw_df.sparkSession
    counts = _report_counts(raw_df)
    table = KeyedTable(spark, target.table_path, counts.schema, ["report", "label"])

    def read_counts() -> DataFrame:
        if table.batches():
            return table.read()
        return _report_counts(spark.createDataFrame([], raw_df.schema))

    return LiveTable(
        write_batches(counts, table, table.replace, target, "complete").query,
        read_counts,
    )


def company_salaries(raw_df: DataFrame, target: StreamTarget) -> LiveTable:
    """Maintain each company's posting count, mean salary and latest load time."""
    company_stats = (
        curate(raw_df, keep=["loaded_at"])
        .groupBy("company")
        .agg(*reports.count_and_mean(), F.max("loaded_at").alias("last_loaded_at"))
    )
    with state_on_disk(raw_df.sparkSession):
        return upsert_rows(company_stats, ["company"], target)


def sliding_salaries(raw_df: DataFrame, target: StreamTarget) -> LiveTable:
    """Maintain posting volume and pay per role over seven-day sliding windows.

    Late postings update past windows. State is one entry per day and role, so retaining all of it
    is cheap.
    """
    window_stats = market.sliding_salary(
        curate(raw_df, keep=[parse_iso_date().alias("day")]), "day"
    )
    return upsert_rows(window_stats, ["period_start", "title_category"], target)


def new_listings(raw_df: DataFrame, target: StreamTarget) -> LiveTable:
    """Deduplicate by URL, emitting each one in the first micro-batch that contains it.

    ``dropDuplicates`` would shuffle every duplicate of a hot URL to one task, whereas an aggregation
    combines them map-side first. A URL is new if all its occurrences share one batch timestamp.
    """
    listings = (
        raw_df.filter(F.col("job_url").isNotNull())
        .withColumn("batch_time", F.current_timestamp())
        .groupBy("job_url")
        .agg(
            F.min(F.struct("posting_id", "title", "company")).alias("posting"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )
    first_seen_df = listings.filter("is_new").select("job_url", "posting.*")
    table = BatchTable(raw_df.sparkSession, target.table_path, first_seen_df.schema)
    with state_on_disk(raw_df.sparkSession):
        return write_batches(first_seen_df, table, table.publish, target, "update")


def pay_changes(raw_df: DataFrame, target: StreamTarget) -> LiveTable:
    """Maintain a table of listings whose latest salary differs from their first.

    First and latest are the min and max by load time rather than arrival order, so the stream need
    not be sorted. A listing is deleted from the table when its salary reverts to the first value.
    """
    observation = F.struct(
        "loaded_at", "posting_id", round_to_cents(SALARY).alias("salary")
    )
    listings = (
        curate(
            raw_df.filter(F.col("job_url").isNotNull()), keep=["job_url", "loaded_at"]
        )
        .groupBy("job_url")
        .agg(
            F.min(observation)["salary"].alias("first_salary"),
            F.max(observation)["salary"].alias("last_salary"),
            F.max("loaded_at").alias("last_loaded_at"),
            F.count("*").alias("sightings"),
        )
        .filter(F.col("sightings") > 1)
    )
    is_unchanged = F.col("first_salary") == F.col("last_salary")
    with state_on_disk(raw_df.sparkSession):
        return upsert_rows(listings, ["job_url"], target, remove_where=is_unchanged)
