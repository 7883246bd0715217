"""Input DataFrames shared by most queries."""

from pyspark.sql import Column, DataFrame, SparkSession

from wagelens.operators.curation import curate
from wagelens.operators.distribution import ensure_parallelism
from wagelens.plans.curating import rebuild_curated
from wagelens.schema import RAW_POSTINGS_SCHEMA
from wagelens.sources.raw_table import RawTable
from wagelens.sources.tables import read_table


def raw_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    table = RawTable(spark, f"{data_dir}/raw_postings.parquet")
    if table.is_compacted():
        return table.read().select(*RAW_POSTINGS_SCHEMA.names)
    return read_table(spark, data_dir, "raw_postings")


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, data_dir, "landing_lines"), ["file_id", "line_no"]
    )


def curated_postings(
    spark: SparkSession, data_dir: str, *extra_columns: Column | str
) -> DataFrame:
    """Return the curated postings as a lazy view, so unused columns are pruned from the scan."""
    return curate(raw_postings(spark, data_dir), keep=extra_columns)


def curated_table(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Rebuild the curated table in ``output_dir`` and read it back."""
    return rebuild_curated(raw_postings(spark, data_dir), f"{output_dir}/curated")
