"""Salary effects of role, seniority, location and company, each controlling for the other three.

Log salary is modelled as its mean plus one effect per factor. The model is fitted by backfitting:
each factor in turn is refitted to the partial residuals of the others. Postings are pre-aggregated
to one cell per combination of levels, and iterations read only those cells. Effects of the
low-cardinality (narrow) factors, role and seniority, are held on the driver. Effects of the
high-cardinality (wide) factors, location and company, stay in DataFrames.
"""

import json
from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.operators.distribution import GroupSummary
from wagelens.schema import SALARY
from wagelens.workspace import checkpoint

NARROW_FACTORS = ("title_category", "is_senior")
WIDE_FACTORS = ("location", "company")
FACTORS = (*NARROW_FACTORS, *WIDE_FACTORS)


def _lookup_effect(factor: str, effects: pd.Series) -> Column:
    effect_by_level = F.from_json(
        F.lit(json.dumps(effects.to_dict())), "map<string,double>"
    )
    return effect_by_level[F.col(factor)]


class _BackfitState:
    """The current effect estimates and the cells they are fitted to.

    Each cell has a posting count (``size``) and a sum of mean-centered log salaries (``excess``).
    """

    def __init__(self, cells: DataFrame, shrinkage: float) -> None:
        self.cells, self.shrinkage = cells, shrinkage
        self.narrow: dict[str, pd.Series] = {}
        self.wide: dict[str, GroupSummary] = {}

    def refit_narrow(self) -> None:
        """Refit role and then seniority effects from a single aggregation over both factors."""
        grouped = self._without_wide(WIDE_FACTORS).groupBy(*NARROW_FACTORS)
        totals = grouped.agg(
            F.sum("size").alias("size"), F.sum("excess").alias("excess")
        )
        pdf = totals.toArrow().to_pandas()
        for factor in NARROW_FACTORS:
            other_effects = sum(
                pdf[f].map(effects) for f, effects in self.narrow.items() if f != factor
            )
            residual_sum = (
                (pdf["excess"] - pdf["size"] * other_effects).groupby(pdf[factor]).sum()
            )
            postings = pdf.groupby(factor)["size"].sum()
            self.narrow[factor] = residual_sum / (postings + self.shrinkage)

    def refit_wide(self, factor: str) -> None:
        narrow_effects = sum(
            _lookup_effect(name, effects) for name, effects in self.narrow.items()
        )
        residual_sum = F.sum(F.col("excess") - F.col("size") * narrow_effects)
        levels = checkpoint(
            self._without_wide([name for name in WIDE_FACTORS if name != factor])
            .groupBy(factor)
            .agg(
                (residual_sum / (F.sum("size") + self.shrinkage)).alias("effect"),
                F.sum("size").alias("postings"),
                F.count("*").alias("cells"),
            )
        )
        if factor in self.wide:
            self.wide[factor].summary = levels
        else:
            self.wide[factor] = GroupSummary(levels, [factor], "cells")

    def levels(self, factor: str) -> DataFrame:
        """Return each level of ``factor`` with its ``postings`` and ``effect``."""
        if factor in self.wide:
            return self.wide[factor].summary
        counts = self.cells.groupBy(factor).agg(F.sum("size").alias("postings"))
        return counts.withColumn("effect", _lookup_effect(factor, self.narrow[factor]))

    def _without_wide(self, factors: Sequence[str]) -> DataFrame:
        """Return the cells with the current effects of ``factors`` subtracted from ``excess``."""
        cells = self.cells
        for effects in filter(None, map(self.wide.get, factors)):
            joined = effects.join_to(cells, spread_by="cell")
            cells = joined.selectExpr(
                *FACTORS, "cell", "size", "excess - size * effect AS excess"
            )
        return cells


def adjusted_effects(
    curated: DataFrame, num_iterations: int = 10, shrinkage: float = 5
) -> DataFrame:
    """Estimate the salary multiplier for each level of each factor.

    ``shrinkage`` is a pseudo-count of zero-effect postings added to each level. It regularizes
    the estimates for levels with few postings.
    """
    cells = checkpoint(
        curated.where(F.col(SALARY) > 0)
        .groupBy(*(F.col(factor).cast("string").alias(factor) for factor in FACTORS))
        .agg(F.count("*").alias("size"), F.sum(F.log(SALARY)).alias("log_sum"))
        .withColumn("cell", F.xxhash64(*FACTORS))
    )
    mean = F.lit(cells.agg(F.sum("log_sum") / F.sum("size")).first()[0])
    state = _BackfitState(
        cells.withColumn("excess", F.col("log_sum") - F.col("size") * mean), shrinkage
    )
    for _ in range(num_iterations):
        state.refit_narrow()
        for factor in WIDE_FACTORS:
            state.refit_wide(factor)

    effect_dfs = (
        state.levels(factor).select(
            F.lit(factor).alias("factor"),
            F.col(factor).alias("level_name"),
            "postings",
            F.exp("effect").alias("pay_multiplier"),
        )
        for factor in FACTORS
    )
    return reduce(DataFrame.union, effect_dfs)
