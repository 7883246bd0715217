"""The five standard reports and drill-down queries for their underlying postings."""

from pyspark.sql import DataFrame, SparkSession

from wagelens.operators import reports
from wagelens.plans.reporting import publish_report
from wagelens.queries.inputs import curated_table, raw_postings
from wagelens.workspace import resolve_output_folder


def remote_share_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the counts of remote and non-remote postings."""
    output_path = resolve_output_folder(spark, output_dir)
    return publish_report("remote_share", raw_postings(spark, data_dir), output_path)


def employer_counts_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish posting counts for five large technology employers."""
    output_path = resolve_output_folder(spark, output_dir)
    return publish_report("employer_counts", raw_postings(spark, data_dir), output_path)


def relevant_share_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the share of postings that are full-time and pay 100,000 a year or 50 an hour."""
    output_path = resolve_output_folder(spark, output_dir)
    return publish_report("relevant_share", raw_postings(spark, data_dir), output_path)


def category_salary_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish role categories ranked by mean annual salary."""
    output_path = resolve_output_folder(spark, output_dir)
    return publish_report(
        "category_salaries", curated_table(spark, data_dir, output_path), output_path
    )


def top_companies_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the 20 companies with the highest mean annual salary."""
    output_path = resolve_output_folder(spark, output_dir)
    return publish_report(
        "top_companies", curated_table(spark, data_dir, output_path), output_path
    )


def large_employer_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postings counted by the employer report, exposing false-positive name matches."""
    return reports.employer_postings(raw_postings(spark, data_dir))


def relevant_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-paying full-time postings counted by the relevance report."""
    return reports.relevant_postings(raw_postings(spark, data_dir))
