"""Salary distribution statistics that are robust to outliers."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelens.functions.pay import round_to_cents
from wagelens.operators.distribution import join_summary
from wagelens.operators.quantiles import Distribution
from wagelens.schema import SALARY
from wagelens.workspace import checkpoint

ROLE = ("title_category", "is_senior")
PERCENTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}

# Allow for floating-point error so that a salary exactly on a trimming bound is retained.
_BOUND_TOLERANCE_FACTOR = 1 + 1e-12


def role_percentiles(curated: DataFrame) -> DataFrame:
    """Compute exact salary percentiles for each role and seniority."""
    percentiles = Distribution(curated, ROLE, SALARY).percentiles(PERCENTILES)
    return percentiles.withColumnRenamed("group_size", "postings")


def histogram(curated: DataFrame, width: int = 10_000, top: int = 500_000) -> DataFrame:
    """Count postings per role and salary band, including empty bands. Outer bands are open-ended."""
    clamped = F.least(F.greatest(round_to_cents(SALARY), F.lit(0)), F.lit(top))
    band_start = (F.floor(clamped / width) * width).cast("int").alias("band_start")
    role_window = Window.partitionBy("title_category")
    share = F.sum("postings").over(role_window.orderBy("band_start")) / F.sum(
        "postings"
    ).over(role_window)
    return (
        curated.groupBy("title_category", band_start)
        .count()
        .groupBy("title_category")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("band_start", "count"))).alias(
                "filled"
            )
        )
        .withColumn(
            "band_start", F.explode(F.sequence(F.lit(0), F.lit(top), F.lit(width)))
        )
        .withColumn("postings", F.zeroifnull(F.try_element_at("filled", "band_start")))
        .select(
            "title_category", "band_start", "postings", share.alias("cumulative_share")
        )
    )


def rank_among_peers(curated: DataFrame) -> DataFrame:
    """Rank each posting's salary among postings with the same role, seniority and location."""
    peer_key = [*ROLE, "location"]
    postings = checkpoint(
        curated.select("posting_id", *peer_key, round_to_cents(SALARY).alias("pay"))
    )
    distribution = Distribution(postings, peer_key, "pay")
    medians = distribution.percentiles({"peer_median": 0.5})
    ranks = distribution.ranks().drop("group_size")
    ranked = join_summary(
        postings, ranks, [*peer_key, "pay"], "ties", spread_by="posting_id"
    )
    return join_summary(
        ranked, medians, peer_key, "group_size", spread_by="posting_id"
    ).select(
        "posting_id",
        F.col("group_size").alias("peers"),
        (F.col("below") / F.col("group_size")).alias("share_paid_less"),
        "peer_median",
    )


@dataclass
class _TrimState:
    """A category's current salary bounds and the number of trimming passes applied to it."""

    low: float = -math.inf
    high: float = math.inf
    passes: int = 0

    def keeps(self, salary: Column) -> Column:
        return salary.between(self.low, self.high)


def trimmed_means(
    curated: DataFrame, deviations: float = 3, max_passes: int = 10
) -> DataFrame:
    """Compute each role's mean salary after iteratively removing outliers (sigma clipping).

    A role's retained salaries always form one contiguous range. Each pass is therefore a single
    aggregation over a two-column checkpoint, and only per-role bounds are carried between passes.
    """
    salaries = checkpoint(curated.select("title_category", SALARY))
    category = F.col("title_category")
    salary = F.col(SALARY)
    states: dict[str, _TrimState] = {}
    is_inlier = F.lit(True)
    for _ in range(max_passes):
        mean = F.avg(salary)
        margin = F.stddev_pop(salary) * deviations * _BOUND_TOLERANCE_FACTOR
        has_outliers = (F.min(salary) < mean - margin) | (F.max(salary) > mean + margin)
        unconverged = (
            salaries.filter(is_inlier)
            .groupBy(category)
            .agg(
                mean - margin,
                mean + margin,
                (has_outliers & (margin > 0)).alias("has_extremes"),
            )
            .filter("has_extremes")
            .collect()
        )
        if not unconverged:
            break
        for role, low, high, _ in unconverged:
            previous = states.get(role, _TrimState())
            states[role] = _TrimState(
                max(previous.low, low), min(previous.high, high), previous.passes + 1
            )
        range_checks = (
            F.when(category == role, state.keeps(salary))
            for role, state in states.items()
        )
        is_inlier = F.coalesce(*range_checks, F.lit(True))

    pass_counts = (
        F.when(category == role, state.passes) for role, state in states.items()
    )
    return salaries.groupBy(category).agg(
        F.count("*").alias("postings"),
        F.count_if(is_inlier).alias("kept_postings"),
        F.avg(F.when(is_inlier, salary)).alias("trimmed_salary"),
        F.coalesce(*pass_counts, F.lit(0)).alias("trim_rounds"),
    )
