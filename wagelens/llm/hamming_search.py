"""Exact nearest-neighbour search over binary codes using incremental multi-index hashing.

See Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (CVPR 2012).
Codes are split into m segments and indexed by each one. Iteration r joins the index to the segment
values exactly r bits from the query's. Any code not yet found differs by more than r bits in every
segment, so all distances below m(r + 1) have been searched. A query is complete once its k-th
nearest neighbour falls in that range.

Codes are deduplicated before indexing and searching, and skewed buckets are salted.
"""

import math
import operator
from dataclasses import dataclass
from functools import reduce
from itertools import count, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelens.operators.distribution import join_summary, get_shuffle_partitions
from wagelens.workspace import checkpoint_to_parquet

_MIN_SEGMENT_BITS, _MAX_SEGMENT_BITS = 16, 32


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)


def pack_sign_bits(vector: Column, num_bits: int) -> Column:
    """Pack the signs of a vector's first ``num_bits`` components into an array of longs.

    A bit is set only if its component is positive; missing, null and NaN components leave it
    unset. A null vector returns null.
    """

    def pack_word(offset: int) -> Column:
        def set_sign_bit(acc: Column, position: Column) -> Column:
            is_positive = F.nanvl(F.get(vector, offset + position), F.lit(0.0)) > 0
            return F.when(is_positive, acc.bitwiseOR(_bit_mask(position))).otherwise(
                acc
            )

        positions = F.sequence(F.lit(0), F.lit(min(64, num_bits - offset) - 1))
        return F.aggregate(positions, F.lit(0).cast("long"), set_sign_bit)

    return F.when(vector.isNotNull(), F.array(*map(pack_word, range(0, num_bits, 64))))


@dataclass(frozen=True)
class _Segment:
    word: int
    shift: int
    width: int

    def of(self, code_col: str) -> Column:
        shifted = F.shiftrightunsigned(F.col(code_col)[self.word], self.shift)
        return shifted.bitwiseAND(2**self.width - 1)


def _split_into_segments(num_bits: int, segment_bits: float) -> list[_Segment]:
    """Split each 64-bit word of a code into near-equal segments of about ``segment_bits`` bits."""
    segments = []
    for word_index, offset in enumerate(range(0, num_bits, 64)):
        width = min(64, num_bits - offset)
        num_segments = max(
            round(width / segment_bits), math.ceil(width / _MAX_SEGMENT_BITS)
        )
        boundaries = (width * i // num_segments for i in range(num_segments + 1))
        segments += [
            _Segment(word_index, start, stop - start)
            for start, stop in pairwise(boundaries)
        ]
    return segments


def _smallest_k_per_group(
    df: DataFrame, group_col: str, value_col: str, k: int
) -> DataFrame:
    """Collect each group's ``k`` smallest values into a sorted array.

    Each task emits at most ``k`` rows per group.
    """
    row_number = F.row_number().over(
        Window.partitionBy(group_col).orderBy(F.asc_nulls_last(value_col))
    )
    top_k_df = df.withColumn("place", row_number).filter(F.col("place") <= k)
    return top_k_df.groupBy(group_col).agg(
        F.sort_array(F.collect_list(value_col)).alias(value_col)
    )


class _MultiIndex:
    """An index of distinct codes by segment value, partitioned and sorted once for all radii."""

    def __init__(self, codes: DataFrame, size: int, segments: list[_Segment]) -> None:
        self._segments = segments
        num_partitions = get_shuffle_partitions(codes.sparkSession)
        entries = codes.select("*", self._buckets("code")).drop("width")
        num_salts = F.ceil(
            F.count("*") / math.ceil(max(size, 1) * len(segments) / num_partitions)
        )
        # Safe to broadcast: fewer than num_partitions buckets can exceed the mean partition size.
        skewed_buckets = (
            entries.groupBy("bucket")
            .agg(num_salts.alias("pieces"))
            .filter("pieces > 1")
        )
        self._crowded = F.broadcast(checkpoint_to_parquet(skewed_buckets))
        self.entries = (
            self._with_pieces(entries)
            .select(
                "code",
                "id",
                "bucket",
                F.pmod(F.xxhash64("code"), "pieces").alias("piece"),
            )
            .repartition(num_partitions, "bucket", "piece")
            .sortWithinPartitions("bucket", "piece")
        )

    def _buckets(self, code_col: str) -> Column:
        bucket_structs = (
            F.struct(
                (segment.of(code_col) + (segment_index << _MAX_SEGMENT_BITS)).alias(
                    "bucket"
                ),
                F.lit(segment.width).alias("width"),
            )
            for segment_index, segment in enumerate(self._segments)
        )
        return F.inline(F.array(*bucket_structs))

    def _with_pieces(self, df: DataFrame) -> DataFrame:
        return df.join(self._crowded, "bucket", "left").fillna({"pieces": 1})

    def first_seen_at(self, radius: int, searches: DataFrame) -> DataFrame:
        """Return each ``query``'s hits within its ``bound`` that are first found at ``radius``."""
        flipped_bit = F.col("flipped")
        last_bit = F.col("width") - 1
        probes = searches.select("query", "bound", self._buckets("query"))
        probes = probes.withColumn("flipped", F.lit(-1))
        for _ in range(radius):
            probes = (
                probes.filter(flipped_bit < last_bit)
                .withColumn("flipped", F.explode(F.sequence(flipped_bit + 1, last_bit)))
                .withColumn(
                    "bucket", F.col("bucket").bitwiseXOR(_bit_mask(flipped_bit))
                )
            )
        salt = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece")
        probes = self._with_pieces(probes).select("query", "bound", "bucket", salt)

        segment_distances = [
            F.bit_count(s.of("query").bitwiseXOR(s.of("code"))) for s in self._segments
        ]
        distance = reduce(operator.add, segment_distances)
        # Deduplicate hits by matching a code only on its closest segment (the first, if tied).
        segment_ranks = [
            dist * len(segment_distances) + i
            for i, dist in enumerate(segment_distances)
        ]
        probe_rank = radius * len(segment_distances) + F.shiftright(
            "bucket", _MAX_SEGMENT_BITS
        )
        # Force a sort-merge join: the planner estimates the probes to be as small as the queries
        # and would otherwise broadcast them.
        return (
            probes.hint("merge")
            .join(self.entries, ["bucket", "piece"])
            .filter(
                (distance <= F.col("bound"))
                & (reduce(F.least, segment_ranks) == probe_rank)
            )
            .select("query", distance.alias("distance"), F.explode("id").alias("id"))
            .select("query", F.struct("distance", "id").alias("hit"))
        )


def find_nearest_codes(
    items: DataFrame,
    queries: DataFrame,
    num_bits: int,
    k: int = 10,
    segment_bits: int | None = None,
) -> DataFrame:
    """Find the ``k`` nearest items to each query by Hamming distance.

    Both DataFrames need an ``id`` and a ``code`` of ``num_bits`` bits, packed as by
    :func:`pack_sign_bits`. The result has ``query_id``, ``rank``, ``neighbour_id`` and
    ``distance``, with ties broken by the smaller id. A query that is also an item matches itself.
    If there are fewer than ``k`` items, all are returned. Duplicate rows and rows with a null id
    or code are dropped.

    ``segment_bits`` affects only performance. Its default grows with the log of the item count.
    """
    items, queries = (
        df.select("id", "code").dropna().distinct() for df in (items, queries)
    )
    queries = checkpoint_to_parquet(queries.toDF("query_id", "query"))
    codes = checkpoint_to_parquet(_smallest_k_per_group(items, "code", "id", k))
    num_codes, num_ids = codes.agg(
        F.count("*"), F.zeroifnull(F.sum(F.size("id")))
    ).first()
    segments = _split_into_segments(
        num_bits, segment_bits or max(_MIN_SEGMENT_BITS, math.log2(num_codes + 1))
    )
    index = _MultiIndex(codes, num_codes, segments)

    # The bound is the maximum distance until a query has all its hits, or zero with no items.
    distance_bound = F.coalesce(
        F.get("hit", min(k, num_ids) - 1)["distance"], F.lit(num_bits if num_ids else 0)
    )
    empty_hits = F.array().cast(
        f"array<struct<distance: int, id: {dict(items.dtypes)['id']}>>"
    )
    searches = queries.select("query", empty_hits.alias("hit")).distinct()
    completed_searches = []
    index.entries.persist()
    try:
        for radius in count():
            new_hits = index.first_seen_at(
                radius, searches.withColumn("bound", distance_bound)
            )
            previous_hits = searches.select(
                "query", F.explode_outer("hit").alias("hit")
            )
            searches = checkpoint_to_parquet(
                _smallest_k_per_group(previous_hits.union(new_hits), "query", "hit", k)
            )
            is_complete = distance_bound < len(segments) * (radius + 1)
            completed_searches.append(searches.filter(is_complete))
            searches = searches.filter(~is_complete)
            if searches.isEmpty():
                break
    finally:
        index.entries.unpersist()

    results = reduce(DataFrame.union, completed_searches).join(
        queries.groupBy("query").count(), "query"
    )
    return (
        join_summary(queries, results, ["query"], "count", spread_by="query_id")
        .select("query_id", F.posexplode("hit").alias("place", "hit"))
        .select(
            "query_id",
            (F.col("place") + 1).alias("rank"),
            F.col("hit.id").alias("neighbour_id"),
            "hit.distance",
        )
    )
