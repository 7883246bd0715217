"""Broadcast, salting and repartitioning helpers for balancing work and handling data skew."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.workspace import checkpoint


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes; negative if broadcasting is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def _size_in_bytes() -> Column:
    """Return an aggregate that uses the rows' total JSON length as an upper bound on their size."""
    return F.coalesce(F.sum(F.octet_length(F.to_json(F.struct("*")))), F.lit(0))


def fits_broadcast_threshold(df: DataFrame) -> bool:
    """Measure ``df`` and return whether it fits within the session's broadcast threshold."""
    return df.agg(_size_in_bytes()).first()[0] <= _get_broadcast_threshold(
        df.sparkSession
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``df`` if its measured size is within the broadcast threshold."""
    return F.broadcast(df) if fits_broadcast_threshold(df) else df


class GroupSummary:
    """Per-group aggregates that can be joined back to their rows without skew.

    ``summary`` is a materialized DataFrame whose ``count`` column holds the row count per key. It
    is broadcast if its measured size allows. Otherwise, keys with more than one partition's share
    of the joined rows are salted: their rows are hashed into buckets and their summary rows are
    replicated to each bucket. There are fewer hot keys than shuffle partitions, which bounds the
    broadcast hot key list. ``summary`` may be replaced with updated aggregates for the same groups.
    """

    def __init__(self, summary: DataFrame, keys: Sequence[str], count: str) -> None:
        spark = summary.sparkSession
        self.summary = summary
        self._keys = list(keys)
        size_bytes, total_rows = self.summary.agg(
            _size_in_bytes(), F.sum(count)
        ).first()
        self._is_small = size_bytes <= _get_broadcast_threshold(spark)
        self._partitions = get_shuffle_partitions(spark)
        self._pieces = F.ceil(
            F.col(count) / math.ceil((total_rows or 1) / self._partitions)
        )

    def join_to(self, df: DataFrame, spread_by: Column | str) -> DataFrame:
        """Inner-join the summary to ``df``. ``spread_by`` is the salt and must vary per key's rows."""
        keys, num_buckets = self._keys, self._pieces
        if self._is_small:
            return df.join(F.broadcast(self.summary), keys)
        hot_keys = (
            self.summary.filter(num_buckets > 1)
            .select(*keys, num_buckets.alias("_pieces"))
            .distinct()
        )
        # The limit drops no rows; it only gives the planner an upper bound on the row count.
        with_buckets = df.join(
            F.broadcast(hot_keys.limit(self._partitions)), keys, "left"
        )
        salted = with_buckets.withColumn(
            "_salt", F.zeroifnull(F.pmod(F.xxhash64(spread_by), "_pieces"))
        )
        replicated = self.summary.withColumn(
            "_salt", F.explode(F.sequence(F.lit(0), num_buckets - 1))
        )
        return salted.join(replicated, [*keys, "_salt"]).drop("_pieces", "_salt")


def join_summary(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    count: str,
    spread_by: Column | str,
) -> DataFrame:
    """Checkpoint a per-group ``summary`` and join it back to ``df``. See :class:`GroupSummary`."""
    return GroupSummary(checkpoint(summary), keys, count).join_to(df, spread_by)


def join_lookup(
    df: DataFrame, lookup: DataFrame, *keys: str, spread_by: Column | str
) -> DataFrame:
    """Inner-join ``df``, which may be skewed on ``keys``, to a lookup with few rows per key."""
    df = checkpoint(df)
    lookup_with_counts = (
        df.groupBy(*keys).agg(F.count("*").alias("_demand")).join(lookup, list(keys))
    )
    return join_summary(df, lookup_with_counts, keys, "_demand", spread_by).drop(
        "_demand"
    )


def estimate_task_count(scan: DataFrame) -> int:
    """Return the scan's partition count or the default parallelism, whichever is larger."""
    return max(
        scan.rdd.getNumPartitions(), scan.sparkSession.sparkContext.defaultParallelism
    )


def ensure_parallelism(
    scan: DataFrame, key: Sequence[str] = ("posting_id",)
) -> DataFrame:
    """Repartition a scan across all cores before expensive per-row processing.

    Only batch inputs with fewer partitions than cores are shuffled, so this is a no-op at scale.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    if scan.isStreaming or scan.rdd.getNumPartitions() >= cores:
        return scan
    return scan.repartition(cores, *key)
