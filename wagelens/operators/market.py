"""Posting counts and salary aggregates by location, job attributes and time period.

Curation fills missing locations and dates with defaults. Aggregations that need to tell defaults
from real values take the raw value as an extra column, which :func:`curate` can pass through.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagelens.operators.reports import count_and_mean
from wagelens.schema import SALARY

CUBE_DIMENSIONS = ("title_category", "is_senior", "is_remote", "job_type")
UNKNOWN_AREA = "UNKNOWN"

_CITY_AND_STATE = r"(?s)\A(.+), ([A-Z]{2})\z"


def _subtotals(curated: DataFrame, *keys: str) -> DataFrame:
    """Pre-aggregate count and salary sum by key, so rollups and cubes expand fewer rows."""
    return curated.groupBy(*keys).agg(
        F.count("*").alias("postings"), F.sum(SALARY).alias("payroll")
    )


def salary_by_location(curated: DataFrame, raw_location_col: str) -> DataFrame:
    """Aggregate posting and company counts, mean salary and remote share by location.

    ``defaulted_postings`` counts the postings whose location was filled with the default.
    """
    postings, average_salary = count_and_mean()
    return curated.groupBy("location").agg(
        postings,
        F.count_if(F.col(raw_location_col).isNull()).alias("defaulted_postings"),
        F.count_distinct("company").alias("companies"),
        average_salary,
        F.avg(F.col("is_remote").cast("int")).alias("remote_share"),
    )


def salary_by_state(curated: DataFrame, raw_location_col: str) -> DataFrame:
    """Roll up posting count and mean salary by state and city, parsed from ``City, ST``."""
    location = F.regexp_replace(F.upper(F.trim(raw_location_col)), r", US\z", "")
    city, state = (
        F.coalesce(
            F.nullif(F.regexp_extract(location, _CITY_AND_STATE, group), F.lit("")),
            F.lit(UNKNOWN_AREA),
        )
        for group in (1, 2)
    )
    level = (
        F.when(F.isnull("state"), "all")
        .when(F.isnull("city"), "state")
        .otherwise("city")
    )
    return (
        _subtotals(curated, raw_location_col)
        .withColumns({"state": state, "city": city})
        .rollup("state", "city")
        .agg(
            F.sum("postings").alias("postings"),
            (F.sum("payroll") / F.sum("postings")).alias("average_salary"),
        )
        .select(level.alias("area_level"), "*")
    )


def market_cube(curated: DataFrame) -> DataFrame:
    """Build a cube of posting count, company count and mean salary over ``CUBE_DIMENSIONS``."""
    return (
        _subtotals(curated, *CUBE_DIMENSIONS, "company")
        .cube(*CUBE_DIMENSIONS)
        .agg(
            F.sum("postings").alias("postings"),
            F.count_distinct("company").alias("companies"),
            (F.sum("payroll") / F.sum("postings")).alias("average_salary"),
        )
    )


def weekly_trend(curated: DataFrame, date_col: str) -> DataFrame:
    """Aggregate posting count and mean salary by role and week.

    Includes the week-over-week change in postings and the four-week rolling mean salary.
    """
    dated = curated.filter(F.col(date_col).isNotNull())
    with_week = dated.withColumn(
        "week_start", F.date_sub(date_col, F.weekday(date_col))
    )
    window = Window.partitionBy("title_category").orderBy(F.unix_date("week_start"))
    previous_week = window.rangeBetween(-7, -7)
    last_4_weeks = window.rangeBetween(-21, 0)
    postings = F.col("postings")
    salary_sum = F.col("payroll")
    rolling_salary = F.sum(salary_sum).over(last_4_weeks) / F.sum(postings).over(
        last_4_weeks
    )
    return _subtotals(with_week, "title_category", "week_start").select(
        "title_category",
        "week_start",
        "postings",
        (salary_sum / postings).alias("average_salary"),
        (postings - F.zeroifnull(F.sum(postings).over(previous_week))).alias(
            "postings_change"
        ),
        rolling_salary.alias("salary_4_weeks"),
    )


def sliding_salary(curated: DataFrame, date_col: str, days: int = 7) -> DataFrame:
    """Aggregate posting count and mean salary by role over ``days``-day windows sliding daily."""
    period_starts = F.array(*(F.date_sub(date_col, offset) for offset in range(days)))
    return (
        curated.filter(F.col(date_col).isNotNull())
        .withColumn("period_start", F.explode(period_starts))
        .groupBy("period_start", "title_category")
        .agg(*count_and_mean())
    )
