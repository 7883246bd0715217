"""Exact ranks and percentiles for groups of any size.

Spark's exact ``percentile`` holds all of a group's values in one task's memory. This module instead
counts each distinct value and buckets the values into narrow bands. Only band totals are sorted per
group, and values are sorted within their own band.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelens.workspace import checkpoint

# Bands are log-scaled, each about 0.1% wide, so outliers cannot force other values into one band.
_BANDS_PER_LOG_UNIT = 1024


class Distribution:
    """The distribution of a column's non-null values, grouped by non-null ``keys``."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], value_col: str) -> None:
        self.keys = list(keys)
        self.value = value_col
        band = F.floor(
            F.signum(value_col) * F.log1p(F.abs(value_col)) * _BANDS_PER_LOG_UNIT
        )
        grouped = rows.filter(F.col(value_col).isNotNull()).groupBy(*keys, value_col)
        self._values = checkpoint(
            grouped.agg(F.count("*").alias("ties")).withColumn("band", band)
        )

        window = Window.partitionBy(*keys)
        below_band = F.sum("in_band").over(window.orderBy("band")) - F.col("in_band")
        self._bands = (
            self._values.groupBy(*keys, "band")
            .agg(F.sum("ties").alias("in_band"))
            .withColumns(
                {"below_band": below_band, "group_size": F.sum("in_band").over(window)}
            )
        )

    def ranks(self) -> DataFrame:
        """Return one row per group and value, with counts ``ties``, ``below`` and ``group_size``.

        ``ties`` counts the rows with that value, and ``below`` the rows with a smaller one.
        """
        return self._rank_within(self._bands)

    def percentiles(self, fractions: Mapping[str, float]) -> DataFrame:
        """Return each group's ``group_size`` and a linearly interpolated column per fraction."""
        positions = {
            name: (F.col("group_size") - 1) * p for name, p in fractions.items()
        }
        start = F.col("below_band")
        stop = F.col("below_band") + F.col("in_band")
        contains_percentile = reduce(
            or_,
            (
                (F.ceil(pos) >= start) & (F.floor(pos) < stop)
                for pos in positions.values()
            ),
        )
        ranked = self._rank_within(self._bands.filter(contains_percentile))
        return ranked.groupBy(*self.keys, "group_size").agg(
            *(self._interpolate(pos).alias(name) for name, pos in positions.items())
        )

    def _rank_within(self, bands: DataFrame) -> DataFrame:
        band_window = Window.partitionBy(*self.keys, "band").orderBy(self.value)
        below = F.col("below_band") + F.sum("ties").over(band_window) - F.col("ties")
        return self._values.join(bands, [*self.keys, "band"]).select(
            *self.keys, self.value, "ties", below.alias("below"), "group_size"
        )

    def _interpolate(self, position: Column) -> Column:
        value = F.col(self.value).cast("double")
        lower = F.max(F.when(F.col("below") <= F.floor(position), value))
        upper = F.max(F.when(F.col("below") <= F.ceil(position), value))
        interpolated = lower + (upper - lower) * (position - F.floor(position))
        return F.when(lower == upper, lower).otherwise(interpolated)
