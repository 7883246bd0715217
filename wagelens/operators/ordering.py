"""Ranking, prefix sums and range lookups that avoid large single-task windows.

A window function processes each window partition in a single task. These operators instead
range-partition the data into evenly sized slices, process each slice independently, and combine
the results using one offset per slice.
"""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelens.workspace import checkpoint

# Range bounds sort before items at the same point, which makes ranges half-open.
_START, _STOP, _ITEM = 0, 1, 2


def top_n(
    df: DataFrame, order_by: Sequence[Column | str], limit: int, rank_col: str
) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, with a 1-based rank in ``rank_col``.

    Each task emits at most ``limit`` rows, so the unpartitioned window stays small.
    """
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(limit).withColumn(rank_col, rank)


def range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort rows into evenly sized range partitions and add the partition ID as ``slice_no``.

    ``slice_no`` is non-decreasing in sort order. Partition boundaries are sampled, so the result
    is checkpointed to keep them consistent for all consumers.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return checkpoint(sorted_df.withColumn("slice_no", F.spark_partition_id()))


def _slice_offset(slices: DataFrame, weight: Column) -> Column:
    """Return the sum of an integer ``weight`` over all slices preceding the current row's."""
    totals = dict(slices.groupBy("slice_no").agg(F.sum(weight)).collect())
    ordered_totals = (
        totals.get(slice_no, 0) for slice_no in range(max(totals, default=0))
    )
    offsets = F.from_json(
        F.lit(json.dumps([0, *accumulate(ordered_totals)])), "array<bigint>"
    )
    return F.get(offsets, F.col("slice_no"))


def _row_index_in_partition() -> Column:
    """Return the 0-based row index within the partition: the low 33 bits of the monotonic ID."""
    return F.monotonically_increasing_id() % 2**33


def with_prefix_sum(
    df: DataFrame, order_by: Sequence[str], weight: Column, output_col: str
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of an integer ``weight`` by ``order_by``."""
    slices = range_partition(df, order_by)
    slice_window = Window.partitionBy("slice_no").orderBy(*order_by)
    running_sum = F.sum(weight).over(
        slice_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return slices.withColumn(
        output_col, _slice_offset(slices, weight) + running_sum - weight
    ).drop("slice_no")


def locate_ranges(
    items: DataFrame,
    item_id: str,
    ranges: DataFrame,
    range_id: Sequence[str],
    keys: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Find the items in each range without a range join.

    A range covers the items that share its ``keys`` and satisfy ``start <= point < stop``. Items
    and range bounds are sorted together, so the items of each range are contiguous.

    Returns the items with their ``position`` when sorted by keys, point and ID, and the non-empty
    ranges with their ``first_position`` and ``last_position``. This takes one sort, regardless of
    how many ranges overlap.
    """
    endpoints = F.stack(F.lit(2), "start", F.lit(_START), "stop", F.lit(_STOP))
    bounds = ranges.select(*keys, *range_id, endpoints.alias("point", "kind"))
    points = items.select(*keys, item_id, "point", F.lit(_ITEM).alias("kind"))
    events = points.unionByName(bounds, allowMissingColumns=True)
    events = range_partition(events, [*keys, "point", "kind", item_id, *range_id])

    kind = F.col("kind")
    slice_offset = _slice_offset(events, (kind == _ITEM).cast("long"))
    indexed_items = events.filter(kind == _ITEM).withColumn(
        "position", slice_offset + _row_index_in_partition()
    )
    items_before = slice_offset + F.col("events_before") - F.col("bounds_before")
    indexed_ranges = (
        events.withColumn("events_before", _row_index_in_partition())
        .filter(kind != _ITEM)
        .withColumn("bounds_before", _row_index_in_partition())
        .groupBy(*keys, *range_id)
        .agg(
            F.max(F.when(kind == _START, items_before)).alias("first_position"),
            F.max(F.when(kind == _STOP, items_before - 1)).alias("last_position"),
        )
        .filter(F.col("first_position") <= F.col("last_position"))
    )
    return indexed_items.select(*keys, item_id, "point", "position"), indexed_ranges
