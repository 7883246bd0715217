"""Queries for hiring activity and salaries by company."""

from pyspark.sql import DataFrame, SparkSession

from wagelens.operators import companies, reports, sketches
from wagelens.operators.curation import EXCLUDED_COMPANIES, CurationRules, curate
from wagelens.queries.inputs import curated_postings, raw_postings
from wagelens.sources.tables import read_table

# Midpoint between the share that must be reported (0.5%) and the share that must not be (0.4%).
_HEAVY_HITTER_SHARE = 0.0045


def salary_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posting count and salary statistics for each company."""
    return reports.salary_by_company(curated_postings(spark, data_dir))


def top_companies_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five highest-paying companies for each role and location."""
    return companies.top_per_market(curated_postings(spark, data_dir))


def salary_outlier_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies with outlier mean salaries, as candidates for the curation exclusion list."""
    all_company_postings = curate(
        raw_postings(spark, data_dir), CurationRules(excluded_companies=())
    )
    return companies.pay_outliers(all_company_postings, EXCLUDED_COMPANIES)


def employer_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count postings for each watchlist employer, matching its aliases as substrings."""
    aliases = read_table(spark, data_dir, "employer_aliases")
    return companies.watchlist_counts(raw_postings(spark, data_dir), aliases)


def approx_top_hirers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies that account for at least 0.5% of postings, with approximate counts."""
    return sketches.heavy_hitters(
        raw_postings(spark, data_dir), "company", _HEAVY_HITTER_SHARE
    )


def company_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each employer's name variants and brands by their shared company pages."""
    return companies.group_company_identities(raw_postings(spark, data_dir))
