"""Normalize pay across pay intervals and currencies to yearly USD."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelens.functions import pay
from wagelens.functions.dates import utc_date
from wagelens.operators.distribution import join_summary

# Number of pay periods per year for each pay interval.
PERIODS_PER_YEAR = {
    "yearly": 1,
    "monthly": 12,
    "weekly": 52,
    "daily": 260,
    "hourly": pay.HOURS_PER_YEAR,
}
USD = "USD"


def _periods_per_year() -> Column:
    interval_cases = [
        F.when(F.lower("pay_interval") == name, n)
        for name, n in PERIODS_PER_YEAR.items()
    ]
    return F.coalesce(
        *interval_cases, F.when(pay.has_amount_below(), pay.HOURS_PER_YEAR).otherwise(1)
    )


def _join_rate_as_of(currency_days: DataFrame, rates: DataFrame) -> DataFrame:
    """As-of join each ``currency`` and ``day`` to the latest valid rate, with no lookback limit."""
    valid_rates = rates.filter((F.col("usd_rate") > 0) & ~F.isnan("usd_rate"))
    daily_rates = valid_rates.withColumnRenamed("rate_date", "day")
    currency_window = Window.partitionBy("currency").orderBy("day")
    latest_rate = F.last("usd_rate", ignorenulls=True).over(currency_window)
    return (
        currency_days.unionByName(daily_rates, allowMissingColumns=True)
        .withColumn(
            "usd_rate", F.when(F.col("currency") == USD, 1.0).otherwise(latest_rate)
        )
        .filter(F.col("postings").isNotNull())
    )


def convert_to_yearly_usd(raw: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each posting's yearly pay in local currency and in USD as of its load date.

    Nearly all postings share one currency, so a window over them would be heavily skewed. The as-of
    lookup runs on the small set of distinct (currency, day) pairs and is equi-joined back.
    """
    postings = raw.filter(pay.has_pay_range()).select(
        "posting_id",
        F.coalesce(F.upper("currency"), F.lit(USD)).alias("currency"),
        (pay.pay_midpoint() * _periods_per_year()).alias("yearly_local"),
        utc_date("loaded_at").alias("day"),
    )
    currency_days = postings.groupBy("currency", "day").agg(
        F.count("*").alias("postings")
    )
    effective_rates = _join_rate_as_of(currency_days, rates)
    return (
        join_summary(
            postings,
            effective_rates,
            ["currency", "day"],
            "postings",
            spread_by="posting_id",
        )
        .withColumn("yearly_usd", F.col("yearly_local") * F.col("usd_rate"))
        .select("posting_id", "currency", "yearly_local", "usd_rate", "yearly_usd")
    )
