"""Queries on salary distributions and the factors associated with pay."""

from pyspark.sql import DataFrame, SparkSession

from wagelens.operators import (
    currency,
    mentions,
    pay_factors,
    reports,
    salary_bands,
    sketches,
)
from wagelens.operators.pay_effects import adjusted_effects
from wagelens.queries.inputs import curated_postings, raw_postings
from wagelens.sources.tables import read_table


def salary_by_remote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean pay of remote and non-remote postings."""
    return reports.salary_by_remote(curated_postings(spark, data_dir))


def salary_percentiles_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact salary percentiles by role and seniority."""
    return salary_bands.role_percentiles(curated_postings(spark, data_dir))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate salary quantiles by location and role."""
    return sketches.salary_quantiles(curated_postings(spark, data_dir))


def salary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a salary histogram for each role."""
    return salary_bands.histogram(curated_postings(spark, data_dir))


def trimmed_category_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean pay per role after iteratively removing salary outliers."""
    return salary_bands.trimmed_means(curated_postings(spark, data_dir))


def posting_pay_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each posting's pay within its peer group."""
    return salary_bands.rank_among_peers(curated_postings(spark, data_dir))


def salary_in_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert pay to annual USD, including the intervals and currencies that curation ignores."""
    rates_df = read_table(spark, data_dir, "exchange_rates")
    return currency.convert_to_yearly_usd(raw_postings(spark, data_dir), rates_df)


def remote_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare remote and non-remote pay, controlling for role and seniority."""
    return pay_factors.remote_gap(curated_postings(spark, data_dir))


def senior_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pay premium for senior titles within the same company and role."""
    return pay_factors.senior_premium(curated_postings(spark, data_dir))


def salary_factor_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of salary variance explained by each posting attribute on its own."""
    return pay_factors.factor_strength(curated_postings(spark, data_dir))


def adjusted_pay_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the adjusted effects of role, seniority, location and company on pay."""
    return adjusted_effects(curated_postings(spark, data_dir))


def term_salary_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between description terms and pay."""
    return mentions.term_correlations(curated_postings(spark, data_dir))


def baseline_salary_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of the group-mean salary baselines that any model should outperform."""
    return pay_factors.baseline_errors(curated_postings(spark, data_dir))
