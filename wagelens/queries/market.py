"""Job market queries: locations, skills, benefits and trends."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.functions.dates import parse_iso_date
from wagelens.operators import market, mentions, sketches
from wagelens.queries.inputs import curated_postings, raw_postings
from wagelens.sources.tables import read_table


def salary_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate posting counts and pay by location."""
    curated_df = curated_postings(
        spark, data_dir, F.col("location").alias("raw_location")
    )
    return market.salary_by_location(curated_df, "raw_location")


def salary_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up posting counts and pay by city, state and overall, normalizing location spelling."""
    curated_df = curated_postings(
        spark, data_dir, F.col("location").alias("raw_location")
    )
    return market.salary_by_state(curated_df, "raw_location")


def market_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of postings, employers and pay by role, seniority, remote flag and job type."""
    return market.market_cube(curated_postings(spark, data_dir))


def weekly_market_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly posting volume and pay per role."""
    return market.weekly_trend(
        curated_postings(spark, data_dir, parse_iso_date().alias("day")), "day"
    )


def approx_market_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct listing and employer counts per job board and month, with totals."""
    return sketches.market_size(raw_postings(spark, data_dir))


def benefit_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency of each benefit and the pay of postings that offer it."""
    return mentions.benefit_pay(curated_postings(spark, data_dir))


def skill_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute demand and pay for each skill, per role."""
    skill_terms_df = read_table(spark, data_dir, "skill_terms")
    return mentions.skill_demand(curated_postings(spark, data_dir), skill_terms_df)


def frequent_skill_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of skills that frequently co-occur in postings."""
    skill_terms_df = read_table(spark, data_dir, "skill_terms")
    return mentions.frequent_skill_sets(
        curated_postings(spark, data_dir), skill_terms_df
    )
