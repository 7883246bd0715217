"""Detect benchmark questions in a corpus, even when their numbers, names or units have changed.

Documents and benchmark items are tokenized as templates and joined on hashed token windows.
Matching windows with the same offset form a passage. A passage is a leak if it is long enough and
its slot mapping is consistent: equal values in the item are equal in the document, and distinct
names stay distinct. The same join finds verbatim copies, ignoring case and punctuation.

A fixed-size Bloom filter of benchmark windows drops nearly all other windows before the join.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.llm.documents import document_key
from wagelens.llm.templates import (
    LITERAL,
    NAME,
    TokenizedTexts,
    tokenize_verbatim_and_template,
)
from wagelens.llm.words import sizes_to_offsets, chunks
from wagelens.operators.distribution import (
    broadcast_if_small,
    join_lookup,
    join_summary,
)
from wagelens.workspace import checkpoint_to_parquet

# The Bloom filter has 2**27 bits (16 MiB). Two slices of a window's hash give its two bit indices.
_FILTER_BITS, _FILTER_SHIFTS = 27, (0, 32)
_SLOTS_TYPE = "array<struct<kind: byte, value: long>>"


def _extract_slots(
    tokenized: TokenizedTexts, starts: np.ndarray, window_size: int
) -> pa.ListArray:
    token_indices = starts[:, None] + np.arange(window_size)
    is_slot = tokenized.kinds[token_indices] != LITERAL
    slot_indices = token_indices[is_slot]
    fields = [
        tokenized.kinds[slot_indices].view(np.int8),
        tokenized.values[slot_indices].view(np.int64),
    ]
    slots = pa.StructArray.from_arrays(fields, ["kind", "value"])
    return pa.ListArray.from_arrays(sizes_to_offsets(is_slot.sum(axis=1)), slots)


def _literal_positions(
    tokenized: TokenizedTexts, starts: np.ndarray, window_size: int
) -> pa.ListArray:
    """Return the positions of the literal tokens within each window."""
    is_literal = tokenized.kinds[starts[:, None] + np.arange(window_size)] == LITERAL
    return pa.ListArray.from_arrays(
        sizes_to_offsets(is_literal.sum(axis=1)), np.nonzero(is_literal)[1]
    )


def _extract_windows(
    texts: DataFrame,
    window_sizes: Mapping[bool, Sequence[int]],
    bloom_filter: Broadcast | None = None,
) -> DataFrame:
    """Extract windows from each ``owner``'s ``text``, using ``window_sizes[as_template]``.

    With ``bloom_filter``, return every window that passes the filter. Otherwise, return windows of
    the largest size, or a single window if the text is shorter than that. The ``wording`` column
    is the number of literal tokens in the whole text.
    """

    def build_window_batches(
        owners: pa.Array, as_template: bool, tokenized: TokenizedTexts
    ) -> Iterator[pa.RecordBatch]:
        text_offsets = np.searchsorted(
            tokenized.text_numbers, np.arange(len(owners) + 1)
        )
        token_counts = np.diff(text_offsets)
        literal_counts = np.diff(
            np.searchsorted(np.flatnonzero(tokenized.kinds == LITERAL), text_offsets)
        )
        for window_size in window_sizes.get(as_template, ()):
            starts, hashes = tokenized.windows(window_size)
            hashes = hashes.view(np.int64)
            if bloom_filter:
                for shift in _FILTER_SHIFTS:
                    bit_indices = (hashes >> shift) & (2**_FILTER_BITS - 1)
                    candidates = np.flatnonzero(
                        (bloom_filter.value[bit_indices >> 6] >> (bit_indices & 63)) & 1
                    )
                    starts = starts[candidates]
                    hashes = hashes[candidates]
            elif window_size < max(window_sizes[as_template]):
                is_full_text = (
                    token_counts[tokenized.text_numbers[starts]] == window_size
                )
                starts = starts[is_full_text]
                hashes = hashes[is_full_text]
            text_indices = tokenized.text_numbers[starts]
            yield pa.record_batch(
                {
                    "owner": owners.take(text_indices),
                    "as_template": np.full(len(starts), as_template),
                    "window": hashes,
                    "position": starts - text_offsets[text_indices],
                    "tokens": token_counts[text_indices],
                    "wording": literal_counts[text_indices],
                    "literals": _literal_positions(tokenized, starts, window_size),
                    "slots": _extract_slots(tokenized, starts, window_size),
                }
            )

    def extract_partition_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            for as_template, tokenized in enumerate(
                tokenize_verbatim_and_template(chunk["text"])
            ):
                yield from build_window_batches(
                    chunk["owner"], bool(as_template), tokenized
                )

    schema = (
        f"owner {dict(texts.dtypes)['owner']}, as_template boolean, window long, "
        f"position long, tokens long, wording long, literals array<long>, slots {_SLOTS_TYPE}"
    )
    return checkpoint_to_parquet(texts.mapInArrow(extract_partition_windows, schema))


def _broadcast_bloom_filter(windows: DataFrame) -> Broadcast:
    bit_indices = [
        F.shiftright("window", shift).bitwiseAND(2**_FILTER_BITS - 1)
        for shift in _FILTER_SHIFTS
    ]
    bits_df = windows.select(F.explode(F.array(*bit_indices)).alias("bit"))
    mask = F.expr("shiftleft(1L, CAST(bit % 64 AS INT))")
    nonzero_words = (
        bits_df.groupBy(F.shiftright("bit", 6)).agg(F.bit_or(mask)).toArrow()
    )
    bitset = np.zeros(2**_FILTER_BITS // 64, np.int64)
    bitset[nonzero_words[0]] = nonzero_words[1]
    return windows.sparkSession.sparkContext.broadcast(bitset)


def _match_windows(known: DataFrame, document_windows: DataFrame) -> DataFrame:
    """Join benchmark windows (``known``) to document windows, for passages with a literal token.

    A slot-only window would match every position in any numeric table, so it is not joined on its
    hash alone. It is looked up only at an ``offset`` where a window with literals from the same
    item has already matched.
    """
    join_keys = ["as_template", "window"]
    passage_keys = ["owner", "item", "as_template", "offset"]
    has_literals = F.size("literals") > 0
    known = known.withColumnsRenamed(
        {"owner": "item"}
        | {name: f"item_{name}" for name in ("position", "tokens", "slots")}
    )
    literal_windows, slot_only_windows = (
        document_windows.filter(condition).select(
            "owner", *join_keys, "position", "slots"
        )
        for condition in (has_literals, ~has_literals)
    )
    matched_item_windows = known.join(
        literal_windows.groupBy(*join_keys).count(), join_keys
    )
    anchors = join_summary(
        literal_windows, matched_item_windows, join_keys, "count", spread_by="owner"
    ).drop("count")
    anchors = anchors.withColumn("offset", F.col("position") - F.col("item_position"))
    slot_only_item_windows = known.filter(~has_literals)
    if slot_only_item_windows.isEmpty():
        return anchors
    expected_windows = join_lookup(
        anchors.select(*passage_keys).distinct(),
        slot_only_item_windows,
        "item",
        "as_template",
        spread_by="owner",
    ).withColumn("position", F.col("item_position") + F.col("offset"))
    return anchors.unionByName(
        expected_windows.join(slot_only_windows, ["owner", *join_keys, "position"])
    )


def _is_consistent_slot_mapping(slot_pairs: Column) -> Column:
    """Check that distinct slot pairs map each item value to one value, and names one-to-one."""
    name_pairs = F.filter(slot_pairs, lambda pair: pair["slots"]["kind"] == NAME)
    is_single_valued = F.size(F.array_distinct(slot_pairs["item_slots"])) == F.size(
        slot_pairs
    )
    return is_single_valued & (
        F.size(F.array_distinct(name_pairs["slots"])) == F.size(name_pairs)
    )


class BenchmarkLeaks:
    """Detects passages of ``benchmark`` (``item_id``, ``text``) that occur in ``documents``.

    A leak must cover at least ``min_tokens`` tokens of an item with windows of ``window`` tokens.
    Shorter items must be covered in full, with no minimum length. Null and empty items match
    nothing, and null and empty documents are clean. Each row is evaluated on its own text, even if
    its id is null or duplicated. An item with a null ``item_id`` counts as a leak but is not listed.

    To distinguish a reparameterised item from a numeric table, the whole passage must contain at
    least ``window / 2`` literal tokens, or all of the item's literals if it has fewer. Items with
    no literals can only match verbatim. A template shorter than a window, such as that of
    "Who is Tom?", may match ordinary prose by chance, so a reparameterised match must leave at
    least ``window / 2`` tokens unchanged.
    """

    def __init__(
        self,
        documents: DataFrame,
        benchmark: DataFrame,
        window: int = 8,
        min_tokens: int = 13,
    ) -> None:
        self._documents = documents.select(
            F.struct("*").alias("document"), document_key().alias("owner")
        )
        item_key = F.struct("item_id", F.xxhash64("text").alias("text_hash")).alias(
            "owner"
        )
        items = benchmark.select(item_key, "text").distinct()
        all_window_sizes = dict.fromkeys((False, True), range(1, window + 1))
        item_windows = _extract_windows(items, all_window_sizes).filter("wording > 0")
        window_size = F.least(F.lit(window), "tokens")
        window_sizes = dict(
            item_windows.groupBy("as_template")
            .agg(F.collect_set(window_size))
            .collect()
        )
        texts = self._documents.select("owner", "document.text")
        matches = _match_windows(
            item_windows,
            _extract_windows(
                texts, window_sizes, _broadcast_bloom_filter(item_windows)
            ),
        )

        # The collected sets are bounded: a passage has at most as many windows as its item.
        start = F.col("item_position")
        length = F.size("literals") + F.size("slots")
        literal_positions = F.flatten(
            F.collect_set(F.transform("literals", lambda pos: start + pos))
        )
        covered_positions = F.flatten(
            F.collect_set(F.sequence(start, start + length - 1))
        )
        slot_pairs = F.flatten(F.collect_set(F.arrays_zip("item_slots", "slots")))
        passage_keys = [
            "owner",
            "item",
            "item_tokens",
            "wording",
            "as_template",
            "offset",
        ]
        passages = matches.groupBy(*passage_keys).agg(
            F.size(F.array_distinct(literal_positions)).alias("literals"),
            F.size(F.array_distinct(covered_positions)).alias("covered"),
            F.array_distinct(slot_pairs).alias("fillings"),
        )
        is_long_enough = F.col("covered") >= F.least(F.lit(min_tokens), "item_tokens")
        is_reparameterised = F.exists(
            "fillings", lambda pair: pair["item_slots"] != pair["slots"]
        )
        has_enough_literals = 2 * F.col("literals") >= F.least(
            F.lit(window), 2 * F.col("wording")
        )
        unchanged_slots = F.filter(
            "fillings", lambda pair: pair["item_slots"] == pair["slots"]
        )
        has_enough_unchanged = (
            2 * (F.col("literals") + F.size(unchanged_slots)) >= window
        )
        is_spurious = (
            is_reparameterised & (F.col("item_tokens") < window) & ~has_enough_unchanged
        )
        is_leak = (
            is_long_enough
            & has_enough_literals
            & ~is_spurious
            & _is_consistent_slot_mapping(F.col("fillings"))
        )
        leaks_by_document = passages.filter(is_leak).groupBy("owner")
        self._leaks = broadcast_if_small(
            checkpoint_to_parquet(
                leaks_by_document.agg(
                    F.sort_array(F.collect_set("item.item_id")).alias("item_ids"),
                    F.max(F.col("covered") / F.col("item_tokens")).alias("coverage"),
                    F.max(is_reparameterised).alias("reparameterised"),
                )
            )
        )

    def report(self) -> DataFrame:
        """Return a ``contaminated`` flag and the leaked ``item_ids`` for each input row.

        ``coverage`` is the largest fraction of an item covered by a leak. ``reparameterised`` is
        true if any leak has a slot value that differs from the benchmark item's.
        """
        return self._documents.join(self._leaks, "owner", "left").select(
            "owner.doc_id",
            F.col("coverage").isNotNull().alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.zeroifnull("coverage").alias("coverage"),
            F.coalesce("reparameterised", F.lit(False)).alias("reparameterised"),
        )

    def clean_documents(self) -> DataFrame:
        """Return the uncontaminated input rows with all their columns."""
        return self._documents.join(self._leaks, "owner", "left_anti").select(
            "document.*"
        )
