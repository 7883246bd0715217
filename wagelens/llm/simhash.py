"""Cluster near-duplicate documents by SimHash fingerprints within Hamming distance 4.

Fingerprints are split into three segments. With up to four differing bits, either every segment
differs in at most two bits, or one segment is identical and another differs in at most two.
Segments within two bits share a Golay key, so near-duplicate fingerprints match on three Golay
keys, or on an entire segment and one Golay key.

Fingerprints are shuffled by all but the last of those keys, producing about 30 rows each. The last
key subdivides each bucket within its task, where the Hamming distance is verified and only a
spanning forest of the edges is kept. Identical fingerprints are deduplicated first.
"""

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelens.llm.documents import document_key
from wagelens.llm.golay import INDEX_BITS, find_nearby_codewords
from wagelens.llm.words import (
    WordSequence,
    sizes_to_offsets,
    map_texts,
    expand_runs,
    utf8_bytes,
)
from wagelens.operators.components import connected_components
from wagelens.operators.distribution import (
    GroupSummary,
    broadcast_if_small,
    join_summary,
    get_shuffle_partitions,
)
from wagelens.workspace import checkpoint_to_parquet

MAX_HAMMING_DISTANCE = 4
_SEED = 42
# (bit offset, width) of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Hash tables 0-2 bucket by that segment's value; this one by the Golay keys of segments 0 and 1.
_FUZZY_TABLE = 3
# For each segment, the hash tables whose buckets are subdivided by its Golay keys.
_SPLITS = ((1, 2), (0, 2), (0, 1, _FUZZY_TABLE))
_ROWS_PER_CALL = 100_000
# Sample 1 in N fingerprints to detect skewed buckets. This affects load balancing, not results.
_SAMPLING_STRIDE = 64


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = WordSequence(pc.ascii_lower(texts))
    padded_vocabulary = pc.binary_join_element_wise(
        words.vocabulary.cast(pa.string()), "", " "
    )
    data, word_starts = utf8_bytes(padded_vocabulary.take(words.codes))
    word_counts = np.diff(words.bounds)
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - shingle_words + 1, 1), 0
    )
    text_idx, offset = expand_runs(shingle_counts)
    first_word = words.bounds[text_idx] + offset
    stops = (
        word_starts[first_word + np.minimum(word_counts, shingle_words)[text_idx]] - 1
    )
    shingles = map(
        data.tobytes().__getitem__, map(slice, word_starts[first_word].data, stops.data)
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, len(text_idx)
    )

    non_empty_idx = np.flatnonzero(shingle_counts)
    starts = sizes_to_offsets(shingle_counts)[non_empty_idx]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        set_counts = np.add.reduceat((hashes >> bit) & 1, starts)
        fingerprints[
            non_empty_idx[2 * set_counts > shingle_counts[non_empty_idx]]
        ] |= np.uint64(1 << bit)
    return pa.array(fingerprints.view(np.int64))


def simhash_fingerprint(shingle_words: int = 4) -> Column:
    """Compute the SimHash of ``text``: each bit is set if it is set in over half the shingle hashes.

    Shingles are hashed with XXH64 after lowercasing A-Z and splitting on ASCII whitespace. A text
    with fewer than ``shingle_words`` words is a single shingle. Null and blank texts have
    fingerprint zero.
    """
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def _extract_segment(fingerprints: np.ndarray, segment_idx: int) -> np.ndarray:
    shift, width = _SEGMENTS[segment_idx]
    return (fingerprints >> shift) & (2**width - 1)


def _assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_batch(
        table_id: int, buckets: np.ndarray, fingerprints: np.ndarray
    ) -> pa.RecordBatch:
        table_ids = np.full(len(fingerprints), table_id, np.int8)
        return pa.record_batch(
            {"table": table_ids, "bucket": buckets, "fingerprint": fingerprints}
        )

    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        for segment_idx in range(len(_SEGMENTS)):
            yield build_batch(
                segment_idx, _extract_segment(fingerprints, segment_idx), fingerprints
            )
        row_idx, first_keys = find_nearby_codewords(_extract_segment(fingerprints, 0))
        key_idx, second_keys = find_nearby_codewords(
            _extract_segment(fingerprints[row_idx], 1)
        )
        yield build_batch(
            _FUZZY_TABLE,
            first_keys[key_idx] << INDEX_BITS | second_keys,
            fingerprints[row_idx[key_idx]],
        )


def _assign_cells(fingerprints_df: DataFrame, tile_size: int) -> DataFrame:
    """Assign fingerprints to one ``cell`` per bucket, or one per pair of tiles in a skewed bucket."""

    def bucketize(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            _assign_buckets, "table byte, bucket long, fingerprint long"
        )

    sample_df = bucketize(
        fingerprints_df.filter(
            F.pmod(F.hash("fingerprint"), F.lit(_SAMPLING_STRIDE)) == 0
        )
    )
    estimated_tiles = F.ceil(F.count("*") * _SAMPLING_STRIDE / tile_size).alias("tiles")
    skewed_df = checkpoint_to_parquet(
        sample_df.groupBy("table", "bucket").agg(estimated_tiles).filter("tiles > 1")
    )
    num_tiles = F.coalesce("tiles", F.lit(1))
    tile = F.pmod(F.xxhash64("fingerprint"), num_tiles)
    other_tile = F.col("other")
    cell = F.xxhash64(
        "table", "bucket", F.least(tile, other_tile), F.greatest(tile, other_tile)
    )
    return (
        bucketize(fingerprints_df)
        .join(broadcast_if_small(skewed_df), ["table", "bucket"], "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .select("table", cell.alias("cell"), "fingerprint")
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each (left, right) pair in place. ``roots`` maps each node to its set's minimum node."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = left[is_disjoint]
        right = right[is_disjoint]
        edge_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _verify_cells(cells: pa.Table, max_distance: int) -> pa.Table:
    """Self-join each cell on the last Golay key and link fingerprints within ``max_distance``."""
    table_ids, cell_ids, fingerprints = (
        cells[name].to_numpy() for name in ("table", "cell", "fingerprint")
    )
    nodes, row_to_node = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(nodes))
    for segment_idx, split_tables in enumerate(_SPLITS):
        rows = np.flatnonzero(np.isin(table_ids, split_tables))
        row_idx, last_keys = find_nearby_codewords(
            _extract_segment(fingerprints[rows], segment_idx)
        )
        keys = cell_ids[rows[row_idx]] ^ last_keys
        order = np.argsort(keys)
        keys = keys[order]
        node_idx = row_to_node[rows[row_idx[order]]]
        bits = nodes.view(np.uint64)[node_idx]
        # Each iteration compares the rows that are ``gap`` apart within a run of equal keys.
        left = np.flatnonzero(keys[1:] == keys[:-1])
        gap = 1
        while len(left):
            match_idx = left[
                np.bitwise_count(bits[left] ^ bits[left + gap]) <= max_distance
            ]
            _union_sets(roots, node_idx[match_idx], node_idx[match_idx + gap])
            left, gap = left[:-1][np.diff(left) == 1], gap + 1
    non_root_idx = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table(
        {"fingerprint": nodes[non_root_idx], "root": nodes[roots[non_root_idx]]}
    )


def link_fingerprints(
    fingerprints_df: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    tile_size: int = 2048,
) -> DataFrame:
    """Return (``fingerprint``, ``root``) edges that connect the near-duplicate fingerprints.

    The edges form the same connected components as the set of all pairs within ``max_distance``.
    ``fingerprints_df`` should be materialised and contain distinct values. Buckets larger than both
    ``tile_size`` and several times the expected bucket size are split into tiles, which are compared
    pairwise across tasks.
    """
    if not 0 <= max_distance <= MAX_HAMMING_DISTANCE:
        raise ValueError(f"Golay keys cover distances from 0 to {MAX_HAMMING_DISTANCE}")
    fingerprints_df = fingerprints_df.select("fingerprint")
    estimated_rows = 32 * fingerprints_df.count()
    num_groups = max(
        estimated_rows // _ROWS_PER_CALL,
        2 * get_shuffle_partitions(fingerprints_df.sparkSession),
    )
    expected_bucket_size = estimated_rows // 2 ** (2 * INDEX_BITS)

    def verify(cells: pa.Table) -> pa.Table:
        return _verify_cells(cells, max_distance)

    return (
        _assign_cells(fingerprints_df, max(tile_size, 8 * expected_bucket_size))
        .groupBy(F.pmod("cell", F.lit(num_groups)))
        .applyInArrow(verify, "fingerprint long, root long")
    )


class NearDuplicateClusters:
    """Clusters documents into the connected components of their near-duplicate fingerprints.

    A cluster's id is its minimum ``doc_id``. Rows with a null id are clustered like any other, and
    a cluster of only such rows has a null id. All texts without words share one fingerprint.
    """

    def __init__(
        self,
        documents: DataFrame,
        shingle_words: int = 4,
        max_distance: int = MAX_HAMMING_DISTANCE,
    ) -> None:
        self._documents = documents
        fingerprints_df = documents.select(
            document_key(), simhash_fingerprint(shingle_words)
        )
        self._prints = checkpoint_to_parquet(fingerprints_df.toDF("key", "fingerprint"))
        min_key = F.min("key").alias("first")
        distinct_df = checkpoint_to_parquet(
            self._prints.groupBy("fingerprint").agg(
                min_key, F.count("*").alias("copies")
            )
        )
        edges_df = link_fingerprints(distinct_df, max_distance)
        components_df = connected_components(edges_df, "fingerprint", "root").toDF(
            "fingerprint", "root"
        )
        members_df = distinct_df.join(components_df, "fingerprint", "left").select(
            "fingerprint",
            "copies",
            F.col("first").alias("key"),
            F.coalesce("root", "fingerprint").alias("root"),
        )
        clusters_df = members_df.groupBy("root").agg(
            min_key, F.count("*").alias("members")
        )
        labelled_df = join_summary(
            members_df, clusters_df, ["root"], "members", spread_by="fingerprint"
        )
        self._groups = checkpoint_to_parquet(
            labelled_df.select("fingerprint", "copies", "key", "first")
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``fingerprint`` and the cluster's ``component_id`` for each input row."""
        cluster_summary = GroupSummary(
            self._groups.drop("key"), ["fingerprint"], "copies"
        )
        return cluster_summary.join_to(self._prints, spread_by="key").select(
            "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
        )

    def first_of_each(self) -> DataFrame:
        """Return exactly one input row per cluster, one with the minimum id, with all its columns."""
        representatives_df = self._groups.filter(F.col("key") == F.col("first")).select(
            "key"
        )
        dedup_window = Window.partitionBy("key").orderBy(
            F.xxhash64(F.col("document").cast("string"))
        )
        # Match the key types exactly so that the window and the join share one shuffle of the documents.
        key = (
            document_key().cast(representatives_df.schema["key"].dataType).alias("key")
        )
        return (
            self._documents.select(F.struct("*").alias("document"), key)
            .withColumn("repeat", F.row_number().over(dedup_window))
            .filter("repeat = 1")
            .join(representatives_df, "key", "left_semi")
            .select("document.*")
        )
