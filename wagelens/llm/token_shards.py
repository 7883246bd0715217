"""Store a corpus as one sequence of token ids, in shards that can be queried without decoding.

A shard is one Zstandard-compressed Parquet file with a single row: a wavelet matrix of its tokens,
and the ids and lengths of its documents. Spark's writer commits the files, so any file system works
and task retries leave no duplicates. ``part`` is the id of the partition that produced a shard, and
``offset`` is the number of tokens in that partition's earlier shards.
"""

import zlib
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagelens.llm.documents import document_key
from wagelens.llm.encoding import Encoder
from wagelens.llm.wavelet import WaveletMatrix
from wagelens.llm.words import sizes_to_offsets, chunks
from wagelens.operators.distribution import broadcast_if_small
from wagelens.workspace import checkpoint

_SHARD_SCHEMA = (
    "part int, offset long, length long, doc_ids array<long>, doc_lengths array<long>, "
    "alphabet array<int>, planes binary"
)
_ENCODED_CHUNK_BYTES = 2**22
_UNBOUNDED_END = 2**62

_Lookup = Callable[[WaveletMatrix, pa.StructScalar, int], dict]


def _build_shard_row(batches: list[pa.RecordBatch], offset: int) -> pa.RecordBatch:
    documents = pa.Table.from_batches(batches)
    matrix = WaveletMatrix.of(pc.list_flatten(documents["ids"]).to_numpy())
    lengths = pc.list_value_length(documents["ids"]).to_numpy().astype(np.int64)
    return pa.record_batch(
        {
            "part": batches[0]["part"][:1],
            "offset": [offset],
            "length": [matrix.length],
            "doc_ids": pa.array(
                [documents["doc_id"].to_pylist()], pa.list_(pa.int64())
            ),
            "doc_lengths": [lengths],
            "alphabet": [matrix.alphabet],
            "planes": [matrix.packed],
        }
    )


def write_shards(
    documents: DataFrame,
    path: str,
    encoder: Encoder,
    end_id: int,
    shard_tokens: int = 2**22,
) -> "TokenShards":
    """Encode ``documents`` in ``doc_id`` order to the new directory ``path`` and return a reader.

    ``end_id`` is appended to every document, so a null or empty text encodes to that token alone.
    Rows are not deduplicated: duplicate ids are ordered by text hash, and null ids sort last.
    A shard is flushed soon after it reaches ``shard_tokens``, always at a document boundary.
    """

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, tokens_written, tokens_encoded = [], 0, 0
        for chunk in chunks(batches, min(shard_tokens, _ENCODED_CHUNK_BYTES)):
            ids, bounds = encoder.encode(chunk["text"])
            ids = np.insert(ids, bounds[1:], end_id)
            bounds = bounds + np.arange(len(bounds))
            id_lists = pa.LargeListArray.from_arrays(bounds, ids)
            pending.append(chunk.drop_columns(["text"]).append_column("ids", id_lists))
            tokens_encoded += len(ids)
            if tokens_encoded - tokens_written >= shard_tokens:
                yield _build_shard_row(pending, tokens_written)
                pending, tokens_written = [], tokens_encoded
        if pending:
            yield _build_shard_row(pending, tokens_written)

    keyed_df = documents.select(document_key().alias("key"), "text").select(
        "key.*", "text"
    )
    sort_columns = ["unnamed", "doc_id", "text_hash"]
    sorted_df = keyed_df.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    partitioned_df = sorted_df.select(
        F.spark_partition_id().alias("part"), "doc_id", "text"
    )
    options = {
        "maxRecordsPerFile": 1,
        "compression": "zstd",
        "parquet.enable.dictionary": "false",
    }
    partitioned_df.mapInArrow(build_shards, _SHARD_SCHEMA).write.options(
        **options
    ).parquet(path)
    return TokenShards(documents.sparkSession, path)


class TokenShards:
    """Reader for a sharded corpus. Positions are token offsets from the start of the corpus."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        shards = spark.read.schema(_SHARD_SCHEMA).parquet(path)
        # This unpartitioned window only processes one row per task that wrote shards.
        preceding = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
        parts = shards.groupBy("part").agg(F.sum("length").alias("length"))
        parts = parts.select(
            "part", F.zeroifnull(F.sum("length").over(preceding)).alias("before")
        )
        shards = shards.join(broadcast_if_small(checkpoint(parts)), "part")
        self._shards = shards.withColumn("start", F.col("before") + F.col("offset"))

    def _ask(
        self, lookup: _Lookup, schema: str, start: int = 0, stop: int = _UNBOUNDED_END
    ) -> DataFrame:
        """Call ``lookup(matrix, shard, shard_start)`` on each shard overlapping ``[start, stop)``."""

        def query_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for shard in batch.to_struct_array():
                    alphabet = shard["alphabet"].values
                    planes = shard["planes"].as_buffer()
                    matrix = WaveletMatrix(
                        shard["length"].as_py(), alphabet.to_numpy(), planes
                    )
                    yield pa.record_batch(lookup(matrix, shard, shard["start"].as_py()))

        overlaps = (F.col("start") < stop) & (F.col("start") + F.col("length") > start)
        return self._shards.filter(overlaps).mapInArrow(query_shards, schema)

    def _per_document(
        self,
        column_name: str,
        data_type: str,
        compute: Callable[[np.ndarray, np.ndarray], pa.Array],
    ) -> DataFrame:
        def lookup(
            matrix: WaveletMatrix, shard: pa.StructScalar, shard_start: int
        ) -> dict:
            lengths = shard["doc_lengths"].values
            bounds = sizes_to_offsets(lengths.to_numpy())
            return {
                "doc_id": shard["doc_ids"].values,
                "start": shard_start + bounds[:-1],
                "n_tokens": lengths,
                column_name: compute(bounds, matrix.decode()),
            }

        return self._ask(
            lookup, f"doc_id long, start long, n_tokens long, {column_name} {data_type}"
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` per document, end id included."""
        return self._per_document("ids", "array<int>", pa.ListArray.from_arrays)

    def checksums(self) -> DataFrame:
        """Like :meth:`documents`, with the CRC-32 of the ids as little-endian 32-bit integers."""

        def crc32(bounds: np.ndarray, ids: np.ndarray) -> pa.Array:
            ids = ids.astype("<u4")
            return pa.array(
                [zlib.crc32(ids[start:stop]) for start, stop in pairwise(bounds)]
            )

        return self._per_document("ids_crc32", "long", crc32)

    def tokens(self, start: int, stop: int) -> DataFrame:
        """Return the ``token_id`` at each ``position`` in ``[start, stop)``."""

        def lookup(matrix: WaveletMatrix, _: pa.StructScalar, shard_start: int) -> dict:
            offsets = np.arange(
                max(start - shard_start, 0), min(stop - shard_start, matrix.length)
            )
            return {
                "position": shard_start + offsets,
                "token_id": matrix.access(offsets),
            }

        return self._ask(lookup, "position long, token_id int", start, stop)

    def counts(
        self, token_ids: Sequence[int], start: int = 0, stop: int = _UNBOUNDED_END
    ) -> DataFrame:
        """Return the ``count`` of each requested ``token_id`` that occurs in ``[start, stop)``."""

        def lookup(matrix: WaveletMatrix, _: pa.StructScalar, shard_start: int) -> dict:
            counts = [
                matrix.count(token, start - shard_start, stop - shard_start)
                for token in token_ids
            ]
            return {
                "token_id": np.array(token_ids, np.int32),
                "count": np.array(counts, np.int64),
            }

        shard_counts = self._ask(
            lookup, "token_id int, count long", start, stop
        ).filter("count > 0")
        return shard_counts.groupBy("token_id").agg(F.sum("count").alias("count"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return every ``position`` of a token, with the ``doc_id`` of the containing document."""

        def lookup(
            matrix: WaveletMatrix, shard: pa.StructScalar, shard_start: int
        ) -> dict:
            offsets = matrix.occurrences(token_id)
            doc_ends = np.cumsum(shard["doc_lengths"].values)
            doc_ids = shard["doc_ids"].values.take(
                np.searchsorted(doc_ends, offsets, side="right")
            )
            return {"position": shard_start + offsets, "doc_id": doc_ids}

        return self._ask(lookup, "position long, doc_id long")
