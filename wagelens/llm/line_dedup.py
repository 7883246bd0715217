"""Line-level deduplication: remove exact and near duplicates (edit distance 1) of earlier lines.

See Bocek, Hunt and Stiller, "Fast Similarity Search in Large Dictionaries" (2007). Two lines are
one edit apart if and only if deleting the word at some position from the longer line, or from both,
makes them equal. Each line emits a hashed join key per deletion variant and position. Lines with
equal keys become candidate pairs, the edit distance is verified on the texts, and the later line
is removed.

Most lines have no near duplicate, so a prefilter first runs the same join with half of the line
deleted instead of one word. It needs four keys for most lines and has no false negatives, and only
matching halves are expanded into variants. Ignoring whitespace, all lines that share a variant key
are within one edit of each other, so each line is paired only with its predecessor.
"""

import operator
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import takewhile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelens.llm.words import (
    RollingHash,
    WordSequence,
    sizes_to_offsets,
    chunks,
    hash_strings,
    mix64,
    expand_runs,
)
from wagelens.workspace import checkpoint_to_parquet

# Position of a line. ``version`` is a text hash that distinguishes documents sharing an id.
_LINE_POSITION_TYPE = "struct<doc_id: long, version: int, line_no: int>"
_DOCUMENT_KEY_COLUMNS = ["doc_id", "version"]
# Four cases: a line can be the longer or shorter of a pair, and the edit can be in either half.
_NUM_HALVES = 4
_WHITESPACE_CHARS = " \t\x0b\x0c\r"


@dataclass(frozen=True)
class EditBound:
    """Near-duplicate threshold: one substituted, inserted or deleted word or character.

    In a line with fewer than ``min_words`` words, one word carries too much of the meaning. Such
    lines, including those in scripts without spaces, are compared with each other by character. If
    they also have fewer than ``min_characters`` characters, they only match each other exactly. A
    line of exactly ``min_words`` words and a shorter line are compared at both levels, so they may
    differ by either a missing word or a missing space.
    """

    min_words: int = 8
    min_characters: int = 16

    def spelled_out(self, lines: pa.Array) -> pa.Array:
        """Convert each character to a prefixed token; lines not compared by character become empty."""
        lines = pc.ascii_trim_whitespace(lines)
        long_line_pattern = (
            f"^([^{_WHITESPACE_CHARS}]+[{_WHITESPACE_CHARS}]+){{{self.min_words}}}"
        )
        is_too_long = pc.match_substring_regex(lines, long_line_pattern)
        is_too_short = pc.less(pc.utf8_length(lines), self.min_characters)
        eligible_lines = pc.if_else(pc.or_(is_too_long, is_too_short), "", lines)
        return pc.replace_substring_regex(eligible_lines, ".", "\x01\\0 ")

    def holds(self, left: pa.Array, right: pa.Array) -> pa.Array:
        def tokenize(lines: pa.Array) -> Iterator[list[bytes]]:
            return map(bytes.split, lines.cast(pa.binary()).to_pylist())

        def matches_by_word(a: list[bytes], b: list[bytes]) -> bool:
            return max(len(a), len(b)) >= self.min_words and within_one_edit(a, b)

        def matches_by_char(a: list[bytes], b: list[bytes]) -> bool:
            return bool(a and b) and within_one_edit(a, b)

        word_matches = map(matches_by_word, tokenize(left), tokenize(right))
        char_matches = map(
            matches_by_char,
            *(tokenize(self.spelled_out(side)) for side in (left, right)),
        )
        return pa.array(map(operator.or_, word_matches, char_matches), pa.bool_())


DEFAULT_EDIT_BOUND = EditBound()


def within_one_edit(left: Sequence, right: Sequence) -> bool:
    shorter, longer = sorted((left, right), key=len)
    prefix_len = sum(takewhile(bool, map(operator.eq, shorter, longer)))
    return (
        longer[prefix_len + 1 :]
        == shorter[prefix_len + (len(shorter) == len(longer)) :]
    )


class _DeletionVariants:
    """Computes hashes of lines with a contiguous range of tokens deleted.

    Every line is stored in two forms: all word-level forms first, then all character-level forms.
    ``halves`` is the number of halves per line that can contain the edit, across both forms.
    """

    def __init__(self, bound: EditBound, lines: pa.Array) -> None:
        words = WordSequence(pa.concat_arrays([lines, bound.spelled_out(lines)]))
        self._bounds = words.bounds
        self.sizes = np.diff(words.bounds)
        self._hash = RollingHash(hash_strings(words.vocabulary)[words.codes])
        token_counts = self.sizes.reshape(2, len(lines)).T[:, :, None]
        pair_sizes = token_counts + np.arange(_NUM_HALVES) // 2
        is_eligible = (token_counts > 0) & (pair_sizes >= [[bound.min_words], [1]])
        line_idx, is_char_level, case_idx = np.nonzero(is_eligible)
        self.halves = is_eligible.sum(axis=(1, 2))
        self._halves = (
            line_idx + len(lines) * is_char_level,
            pair_sizes[is_eligible],
            case_idx % 2,
        )

    def half(
        self, line_idx: np.ndarray, half_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each half's form index, the size of the pair's longer line, and its start and stop."""
        flat_idx = sizes_to_offsets(self.halves)[line_idx] + half_idx
        form_idx, size, is_second_half = (column[flat_idx] for column in self._halves)
        return (
            form_idx,
            size,
            size * is_second_half // 2,
            size * (is_second_half + 1) // 2,
        )

    def keys(
        self,
        form_idx: np.ndarray,
        size: np.ndarray,
        start: np.ndarray,
        stop: np.ndarray,
    ) -> np.ndarray:
        """Hash the first ``start`` and last ``size - stop`` tokens of each line into a join key."""
        line_start = self._bounds[form_idx]
        line_end = self._bounds[form_idx + 1]
        prefix_hash = self._hash.between(line_start, line_start + start)
        suffix_hash = self._hash.between(line_end - (size - stop), line_end)
        return (mix64(prefix_hash + size.astype(np.uint64)) + suffix_hash).view(
            np.int64
        )


def _extract_line_features(
    bound: EditBound, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        doc_lines = pc.split_pattern(chunk["text"].fill_null(""), "\n")
        row_idx, line_no = expand_runs(pc.list_value_length(doc_lines).to_numpy())
        lines = pc.ascii_trim_whitespace(doc_lines.flatten())
        non_blank_idx = np.flatnonzero(pc.binary_length(lines))
        lines = lines.take(non_blank_idx)
        doc_keys = chunk.select(_DOCUMENT_KEY_COLUMNS).take(row_idx[non_blank_idx])
        variants = _DeletionVariants(bound, lines)
        keys = variants.keys(*variants.half(*expand_runs(variants.halves)))
        line_bytes = lines.cast(pa.binary()).to_numpy(zero_copy_only=False)
        positions = doc_keys.append_column(
            "line_no", pa.array(line_no[non_blank_idx], pa.int32())
        )
        yield pa.record_batch(
            {
                "digest": pa.array(
                    list(map(xxhash.xxh3_128_digest, line_bytes)), pa.binary()
                ),
                "place": positions.to_struct_array(),
                "keys": pa.ListArray.from_arrays(
                    sizes_to_offsets(variants.halves), keys
                ),
            }
        )


def _generate_deletion_variants(
    bound: EditBound, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        variants = _DeletionVariants(bound, chunk["text"])
        line_idx, _ = expand_runs(pc.list_value_length(chunk["halves"]).to_numpy())
        form_idx, size, start, stop = variants.half(
            line_idx, chunk["halves"].flatten().to_numpy()
        )
        half_idx, offset = expand_runs(stop - start)
        deleted_pos = start[half_idx] + offset
        is_boundary = (form_idx < len(chunk)) & (size == bound.min_words)
        is_shorter = pa.array(variants.sizes[form_idx] < size, mask=~is_boundary)
        yield pa.record_batch(
            {
                "key": variants.keys(
                    form_idx[half_idx], size[half_idx], deleted_pos, deleted_pos + 1
                ),
                "member": chunk["place"].take(line_idx[half_idx]),
                "below_border": is_shorter.take(half_idx),
            }
        )


def _pair_adjacent_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair adjacent sorted rows that share a key, plus a half-null pair at each partition boundary."""

    def build_pairs(
        rows: pa.RecordBatch, earlier_idx: Sequence, later_idx: Sequence
    ) -> pa.RecordBatch:
        earlier_idx = pa.array(earlier_idx, pa.int64())
        later_idx = pa.array(later_idx, pa.int64())
        return pa.record_batch(
            {
                "key": rows["key"].take(pc.coalesce(earlier_idx, later_idx)),
                "earlier": rows["member"].take(earlier_idx),
                "later": rows["member"].take(later_idx),
            }
        )

    last_row = None
    for batch in filter(len, batches):
        if last_row is None:
            yield build_pairs(batch, [None], [0])
        else:
            batch = pa.concat_batches([last_row, batch])
        keys = batch["key"].to_numpy()
        match_idx = np.flatnonzero(keys[1:] == keys[:-1])
        yield build_pairs(batch, match_idx, match_idx + 1)
        last_row = batch[-1:]
    if last_row is not None:
        yield build_pairs(last_row, [0], [None])


def pair_consecutive_members(df: DataFrame) -> DataFrame:
    """Pair each ``member`` (``later``) with the next smaller one (``earlier``) of the same ``key``.

    Range partitioning spreads a skewed key over tasks in proportion to its row count. Only the first
    and last row of each partition then need to be matched across partitions.
    """
    sorted_df = df.repartitionByRange("key", "member").sortWithinPartitions(
        "key", "member"
    )
    member_type = dict(df.dtypes)["member"]
    pairs_df = sorted_df.mapInArrow(
        _pair_adjacent_rows, f"key long, earlier {member_type}, later {member_type}"
    )
    earlier, later = F.col("earlier"), F.col("later")
    # A key's half-null boundary pairs share a window partition; each complete pair gets its own.
    boundary_window = Window.partitionBy("key", F.when(earlier.isNotNull(), later))
    prev_member = F.lag(earlier).over(
        boundary_window.orderBy(F.coalesce(earlier, later), later.isNull())
    )
    return pairs_df.select(
        F.coalesce(earlier, prev_member).alias("earlier"), later
    ).dropna()


def _pair_min_length_boundary_lines(variants_df: DataFrame) -> DataFrame:
    """Pair each line of ``min_words - 1`` words with the first ``min_words`` line sharing its key.

    Short lines with the same key have the same words, but can differ by several whitespace
    characters. Comparing a short line only with its predecessor could therefore miss its match
    with the full-length line.
    """
    is_short = F.col("below_border")
    member = F.col("member")
    return (
        variants_df.filter(is_short.isNotNull())
        .groupBy("key")
        .agg(
            F.min(F.when(~is_short, member)).alias("earlier"),
            F.collect_list(F.when(is_short, member)).alias("short"),
        )
        .select("earlier", F.explode("short").alias("later"))
        .filter(F.col("earlier") < F.col("later"))
    )


def _find_near_duplicate_lines(
    texts_df: DataFrame, distinct_lines_df: DataFrame, bound: EditBound
) -> DataFrame:
    """Return the position (``place``) of each distinct line within one edit of an earlier line."""
    half_keys_df = distinct_lines_df.select(
        "place", F.posexplode("keys").alias("half", "key")
    )
    matched_df = pair_consecutive_members(
        half_keys_df.select("key", F.struct("place.*", "half").alias("member"))
    )
    candidates_df = checkpoint_to_parquet(
        matched_df.select(F.inline(F.array("earlier", "later")))
        .groupBy(*_DOCUMENT_KEY_COLUMNS, "line_no")
        .agg(F.collect_set("half").alias("halves"))
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(F.collect_list(F.struct("line_no", "halves")).alias("suspects"))
    )

    def attach_text(lines: Column) -> Column:
        return F.transform(
            "suspects",
            lambda candidate: candidate.withField(
                "text", F.get(lines, candidate["line_no"])
            ),
        )

    # Bind the split text to a lambda variable so that it is evaluated only once per document.
    candidate_lines = F.inline(
        F.flatten(F.transform(F.array(F.split("text", "\n")), attach_text))
    )
    lines_df = (
        texts_df.join(candidates_df, _DOCUMENT_KEY_COLUMNS)
        .select(*_DOCUMENT_KEY_COLUMNS, candidate_lines)
        .select(
            F.struct(*_DOCUMENT_KEY_COLUMNS, "line_no")
            .cast(_LINE_POSITION_TYPE)
            .alias("place"),
            "text",
            "halves",
        )
    )
    variants_df = lines_df.mapInArrow(
        partial(_generate_deletion_variants, bound),
        f"key long, member {_LINE_POSITION_TYPE}, below_border boolean",
    )
    pairs_df = pair_consecutive_members(variants_df.select("key", "member"))
    pairs_df = pairs_df.union(_pair_min_length_boundary_lines(variants_df)).distinct()
    for side in ("earlier", "later"):
        pairs_df = pairs_df.join(
            lines_df.select("place", "text").toDF(side, f"{side}_text"), side
        )

    @F.arrow_udf("boolean")
    def is_near_duplicate(left: pa.Array, right: pa.Array) -> pa.Array:
        return bound.holds(left, right)

    return pairs_df.filter(is_near_duplicate("earlier_text", "later_text")).select(
        F.col("later").alias("place")
    )


def _collect_line_numbers(lines_df: DataFrame, output_col: str) -> DataFrame:
    return (
        lines_df.select("place.*")
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(F.collect_set("line_no").alias(output_col))
    )


def deduplicate_lines(
    documents: DataFrame, bound: EditBound = DEFAULT_EDIT_BOUND
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text`` and the removed line numbers for each input row.

    Texts are split on line feeds, and lines are ordered by ``doc_id`` and line number. A line is
    removed if any earlier line, retained or not, is an exact duplicate (ignoring leading and
    trailing whitespace) or a near duplicate (within ``bound``). ``removed_lines`` lists the
    zero-based numbers of all removed lines, and ``n_near`` counts the near duplicates.

    Blank lines and null texts are preserved. Duplicate rows count as one document and each gets the
    same result. Different texts that share an id are ordered by hash. Rows with a null id cannot be
    ordered and are returned unchanged. The texts are shuffled once.
    """
    doc_id = F.col("doc_id")
    version = F.hash("text").alias("version")
    # All joins to the texts reuse one shuffle, provided that aliasing the id does not alter the plan.
    texts_df = documents.filter(doc_id.isNotNull()).select(doc_id, version, "text")
    features_df = texts_df.withColumn("doc_id", doc_id.cast("long")).mapInArrow(
        partial(_extract_line_features, bound),
        f"digest binary, place {_LINE_POSITION_TYPE}, keys array<long>",
    )
    earliest = F.min(F.struct("place", "keys")).alias("earliest")
    distinct_lines_df = checkpoint_to_parquet(
        features_df.groupBy("digest").agg(earliest).select("earliest.*")
    )
    near_duplicates_df = _find_near_duplicate_lines(texts_df, distinct_lines_df, bound)

    empty_array = F.array().cast("array<int>")
    first_occurrences = F.coalesce("firsts", empty_array)
    near_duplicates = F.coalesce("near", empty_array)
    non_blank_lines = F.transform(
        "lines",
        lambda line, i: F.when(F.btrim(line, F.lit(_WHITESPACE_CHARS)) != "", i),
    )
    removed_lines = F.array_except(
        F.array_compact(non_blank_lines),
        F.array_except(first_occurrences, near_duplicates),
    )
    retained_lines = F.array_except(
        F.transform("lines", lambda _, i: i), "removed_lines"
    )
    deduplicated_df = (
        texts_df.join(
            _collect_line_numbers(distinct_lines_df, "firsts"),
            _DOCUMENT_KEY_COLUMNS,
            "left",
        )
        .join(
            _collect_line_numbers(near_duplicates_df, "near"),
            _DOCUMENT_KEY_COLUMNS,
            "left",
        )
        .withColumn("lines", F.split("text", "\n"))
        .withColumn("removed_lines", F.coalesce(removed_lines, empty_array))
        .select(
            "doc_id",
            F.array_join(
                F.transform(retained_lines, lambda i: F.get("lines", i)), "\n"
            ).alias("text"),
            "removed_lines",
            F.size(near_duplicates).alias("n_near"),
        )
    )
    return deduplicated_df.union(
        documents.filter(doc_id.isNull()).select(doc_id, "text", empty_array, F.lit(0))
    )
