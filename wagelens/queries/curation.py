"""Queries that build the curated table and inspect the individual curation steps."""

from pyspark.sql import DataFrame, SparkSession

from wagelens.operators import curation
from wagelens.queries.inputs import curated_table, raw_postings
from wagelens.workspace import resolve_output_folder


def curate_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the curated table with valid postings and their annual pay, role and seniority."""
    return curated_table(spark, data_dir, resolve_output_folder(spark, output_dir))


def annualize_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualize the pay range of each raw posting, including those that curation drops."""
    return curation.annualize_pay(raw_postings(spark, data_dir))


def classify_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job title with its rule-based role and seniority."""
    return curation.classify_titles(raw_postings(spark, data_dir))


def curation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize curation outcomes per job board: postings kept, and postings dropped by reason."""
    return curation.funnel(raw_postings(spark, data_dir))
