"""Exact set membership as a column expression, using a Bloom filter cascade.

See Larisch et al., "CRLite" (IEEE S&P 2017). Level 0 holds the member keys. Level 1 holds level 0's
false positives from a known universe of keys, level 2 holds the member keys that are false
positives of level 1, and so on until a level has no false positives. The first level that rejects
a key determines its membership.

The cascade takes a few bytes per member key and grows only logarithmically with the universe.
"""

import json
import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.workspace import checkpoint_to_parquet


@dataclass(frozen=True)
class BloomFilter:
    level: int
    hashes: int
    bits: int
    words: tuple[int, ...] = ()

    @classmethod
    def of(
        cls, keys_df: DataFrame, num_keys: int, level: int, error_rate: float
    ) -> "BloomFilter":
        """Build a filter from the ``key`` column, sized for ``num_keys`` values."""
        num_hashes = math.ceil(-math.log2(error_rate))
        num_words = math.ceil(num_keys * num_hashes / math.log(2) / 64)
        empty_filter = cls(level, num_hashes, 64 * num_words)
        probes_df = keys_df.select(
            "key", F.explode(empty_filter._probes()).alias("probe")
        )
        word_index, mask = empty_filter._address(F.col("key"), F.col("probe"))
        words_by_index = dict(
            probes_df.groupBy(word_index).agg(F.bit_or(mask)).collect()
        )
        return replace(
            empty_filter,
            words=tuple(words_by_index.get(index, 0) for index in range(num_words)),
        )

    def _probes(self) -> Column:
        return F.sequence(F.lit(1), F.lit(self.hashes))

    def _address(self, key: Column, probe: Column) -> tuple[Column, Column]:
        bit_index = F.pmod(F.xxhash64(F.lit(self.level), probe, key), F.lit(self.bits))
        mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), (bit_index % 64).cast("int")
        )
        return F.shiftright(bit_index, 6).cast("int"), mask

    def might_contain(self, key: Column) -> Column:
        words = F.from_json(F.lit(json.dumps(self.words)), "array<bigint>")

        def is_bit_set(probe: Column) -> Column:
            word_index, mask = self._address(key, probe)
            return F.get(words, word_index).bitwiseAND(mask) != 0

        return F.forall(self._probes(), is_bit_set)


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomFilter, ...]

    def contains(self, key: Column) -> Column:
        """Return whether ``key`` is a member. Exact for member keys and keys in the universe."""
        is_member = F.lit(len(self.levels) % 2 == 1)
        for bloom_filter in reversed(self.levels):
            is_member = F.when(bloom_filter.might_contain(key), is_member).otherwise(
                bloom_filter.level % 2 == 1
            )
        return is_member


def build_cascade(
    members_df: DataFrame, universe_df: DataFrame, error_rate: float = 1 / 64
) -> BloomCascade:
    """Build a cascade that separates the keys in ``members_df`` from the rest of ``universe_df``.

    Both DataFrames must have a non-null ``key`` column, which may contain duplicates. The universe
    is scanned twice and never shuffled: level 0 is sized to produce about as many false positives
    as there are member keys.
    """
    num_keys = members_df.count()
    if num_keys == 0:
        return BloomCascade(())
    universe_size = universe_df.agg(F.approx_count_distinct("key")).first()[0]
    levels = [
        BloomFilter.of(
            members_df, num_keys, 0, min(error_rate, num_keys / max(universe_size, 1))
        )
    ]
    key = F.col("key")
    positives_df = universe_df.filter(levels[0].might_contain(key)).select(
        key, F.lit(False).alias("listed")
    )
    candidates = positives_df.union(members_df.select(key, F.lit(True))).groupBy(key)
    candidates = checkpoint_to_parquet(candidates.agg(F.max("listed").alias("listed")))
    while True:
        false_positives_df = candidates.filter(
            F.col("listed") == (len(levels) % 2 == 0)
        )
        num_keys = false_positives_df.count()
        if num_keys == 0:
            return BloomCascade(tuple(levels))
        levels.append(
            BloomFilter.of(false_positives_df, num_keys, len(levels), error_rate)
        )
        candidates = candidates.filter(levels[-1].might_contain(key))
