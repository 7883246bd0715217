"""Queries that track listings and vacancies over time and across job boards."""

from pyspark.sql import DataFrame, SparkSession

from wagelens.operators import boards, listings
from wagelens.operators.ingest import parse_valid_files
from wagelens.plans.merging import CurrentListings
from wagelens.queries.inputs import landing_lines, raw_postings
from wagelens.sources.tables import replace_table
from wagelens.workspace import resolve_output_folder


def latest_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate repeated loads and write the latest version of each listing."""
    latest_df = listings.latest_postings(raw_postings(spark, data_dir))
    return replace_table(
        latest_df, f"{resolve_output_folder(spark, output_dir)}/latest_postings"
    )


def upsert_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the current listings, then upsert the newly landed postings by URL."""
    table = CurrentListings(
        spark, f"{resolve_output_folder(spark, output_dir)}/current_listings"
    )
    table.replace(
        listings.deduplicate_by_url(
            raw_postings(spark, data_dir), "loaded_at", "posting_id"
        )
    )
    landed_df = parse_valid_files(landing_lines(spark, data_dir))
    table.merge(
        listings.deduplicate_by_url(landed_df, "arrived_at", "file_id", "line_no")
    )
    return table.read()


def posting_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each listing's title and pay history with validity periods (SCD Type 2)."""
    history_df = listings.build_listing_history(raw_postings(spark, data_dir))
    return replace_table(
        history_df, f"{resolve_output_folder(spark, output_dir)}/posting_history"
    )


def open_listings_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open listings per day and role."""
    return listings.count_open_listings_by_day(raw_postings(spark, data_dir))


def hiring_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each vacancy's repostings into hiring episodes to identify roles that stay unfilled."""
    return boards.hiring_episodes(raw_postings(spark, data_dir))


def board_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare job boards by volume, pay disclosure, remote work, relevance and freshness."""
    return boards.compare_boards(raw_postings(spark, data_dir))


def board_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vacancies shared by each pair of job boards."""
    return boards.board_overlap(raw_postings(spark, data_dir))
