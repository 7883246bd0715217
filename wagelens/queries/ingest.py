"""Ingestion and data quality queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.functions.json_lines import STATUS_LOADED
from wagelens.operators import ingest, quality
from wagelens.plans.loading import load_lines
from wagelens.plans.reporting import publish_violations
from wagelens.queries.inputs import landing_lines, raw_postings
from wagelens.sources.raw_table import RawTable
from wagelens.sources.tables import read_table
from wagelens.workspace import resolve_output_folder


def quarantine_landing_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid landing lines, quarantine invalid ones, and return the status of each line."""
    raw_table = RawTable(spark, f"{resolve_output_folder(spark, output_dir)}/raw")
    load_lines(landing_lines(spark, data_dir), raw_table, quarantine=True)
    loaded_df = raw_table.read().select(
        "file_id", "line_no", F.lit(STATUS_LOADED).alias("status")
    )
    return loaded_df.unionByName(raw_table.quarantine(), allowMissingColumns=True)


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keys and value types that landing files really contain, and since when."""
    return ingest.schema_drift(landing_lines(spark, data_dir))


def scrape_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the postings scraped per search request, and how many were not already stored."""
    requests_df = read_table(spark, data_dir, "search_requests")
    files_df = read_table(spark, data_dir, "scrape_files")
    return ingest.scrape_yield(requests_df, files_df, raw_postings(spark, data_dir))


def validate_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw postings with quality violations that would distort salaries or reports."""
    path = f"{resolve_output_folder(spark, output_dir)}/violations"
    return publish_violations(raw_postings(spark, data_dir), path)


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of each posting field per job board."""
    return quality.profile_fields(raw_postings(spark, data_dir))
