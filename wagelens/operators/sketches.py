"""Approximate market statistics from mergeable sketches, using one scan and minimal shuffle."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.functions.dates import utc_date
from wagelens.functions.postings import site_or_unknown
from wagelens.schema import SALARY

# 2^14 registers give a distinct count a standard error of about 0.8%.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Per-task sketches are first merged into this many groups, so no single task reads them all.
_MERGE_GROUPS = 512


def market_size(raw: DataFrame) -> DataFrame:
    """Estimate distinct listings and companies per board and month, with all subtotals.

    Subtotals union the per-group sketches, so a value that appears in several groups counts once.
    """

    def build_hll_sketch(column: str) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_agg(hashed, _HLL_PRECISION).alias(column)

    load_month = F.trunc(utc_date("loaded_at"), "month").alias("load_month")
    return (
        raw.groupBy(site_or_unknown(), load_month)
        .agg(
            F.count("*").alias("postings"),
            build_hll_sketch("job_url"),
            build_hll_sketch("company"),
        )
        .cube("site", "load_month")
        .agg(
            F.sum("postings").alias("postings"),
            F.hll_sketch_estimate(F.hll_union_agg("job_url")).alias("listings"),
            F.hll_sketch_estimate(F.hll_union_agg("company")).alias("companies"),
        )
    )


def salary_quantiles(curated: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th salary percentiles for each location and role."""
    probabilities = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    quantiles = F.percentile_approx(
        SALARY, list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return curated.groupBy("location", "title_category").agg(
        F.count("*").alias("postings"),
        *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
    )


def heavy_hitters(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the values estimated to make up at least ``min_share`` of a column's non-null rows.

    At most ``1 / min_share`` values are returned. The error in each ``postings`` count is below
    ``min_share / 10`` of the non-null rows. ``min_share`` may be as low as 1 in 25,000.
    """
    max_results = math.ceil(1 / min_share)
    max_items_tracked = 40 * max_results
    return (
        df.filter(F.col(column).isNotNull())
        .select(column, (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("total"),
            F.expr(f"approx_top_k_accumulate(`{column}`, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        # Group by a constant to exclude empty partitions, as the merge cannot handle empty input.
        .groupBy(F.lit("all"))
        .agg(
            F.sum("total").alias("total"),
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .select(
            "total",
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {2 * max_results})")),
        )
        .filter(F.col("count") >= min_share * F.col("total"))
        .select(F.col("item").alias(column), F.col("count").alias("postings"))
    )
