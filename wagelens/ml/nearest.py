"""Exact cosine nearest neighbours for a small query set and a very large candidate set.

Queries are broadcast in blocks of bounded size to avoid shuffling the candidates. Each task
multiplies a block by its local candidates and emits only the top k matches per query.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagelens.workspace import checkpoint

_ENTRIES_PER_BLOCK = 30_000
_CELLS_PER_STEP = 4_000_000
# Similarities are rounded to this many decimals for ranking. Ties are broken by the smaller id.
_SIMILARITY_DECIMALS = 9


def _to_normalized_matrix(vectors: pa.RecordBatch, axes: pa.Array) -> np.ndarray:
    """L2-normalize the vectors and return their components along ``axes`` as a dense matrix."""
    rows = np.repeat(
        np.arange(len(vectors)), vectors["axes"].value_lengths().to_numpy()
    )
    values = vectors["values"].flatten().to_numpy()
    norms = np.sqrt(np.bincount(rows, values**2, len(vectors)))
    columns = pc.index_in(vectors["axes"].flatten(), axes).fill_null(-1).to_numpy()
    matrix = np.zeros((len(vectors), len(axes)))
    matrix[rows[columns >= 0], columns[columns >= 0]] = values[columns >= 0]
    return matrix / np.where(norms > 0, norms, 1)[:, None]


def _top_k_in_partition(
    block: Broadcast, count: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    queries = block.value
    axes = pc.unique(queries["axes"].flatten())
    query_matrix = _to_normalized_matrix(queries, axes)
    chunk_size = max(1, _CELLS_PER_STEP // max(len(axes), len(queries)))
    for batch in batches:
        sorted_batch = batch.sort_by("id")
        for offset in range(0, len(sorted_batch), chunk_size):
            candidates = sorted_batch.slice(offset, chunk_size)
            similarity = query_matrix @ _to_normalized_matrix(candidates, axes).T
            score = similarity.round(_SIMILARITY_DECIMALS)
            top_k = np.argsort(-score, axis=1, kind="stable")[:, :count]
            yield pa.record_batch(
                {
                    "query_id": np.repeat(queries["id"].to_numpy(), top_k.shape[1]),
                    "candidate_id": candidates["id"].to_numpy()[top_k].ravel(),
                    "similarity": np.take_along_axis(similarity, top_k, 1).ravel(),
                    "score": np.take_along_axis(score, top_k, 1).ravel(),
                }
            )


def find_nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, count: int, queries_per_block: int = 256
) -> DataFrame:
    """Return each query's top ``count`` candidates with positive similarity, by ``match_rank``.

    Both inputs are sparse vectors: an ``id``, distinct ``axes`` of any type, and their ``values``.
    """
    spark = queries.sparkSession
    queries = checkpoint(queries)
    num_queries, num_entries = queries.agg(
        F.count("*"), F.zeroifnull(F.sum(F.size("axes")))
    ).first()
    num_blocks = math.ceil(
        max(num_queries / queries_per_block, num_entries / _ENTRIES_PER_BLOCK)
    )
    if num_blocks > 1:
        candidates = checkpoint(candidates)

    schema = "query_id long, candidate_id long, similarity double, score double"
    rank_window = Window.partitionBy("query_id").orderBy(
        F.desc("score"), "candidate_id"
    )

    def select_top_k(pairs: DataFrame) -> DataFrame:
        similar = pairs.filter(F.col("similarity") > 0)
        ranked = similar.withColumn("match_rank", F.row_number().over(rank_window))
        return ranked.filter(F.col("match_rank") <= count).drop("score")

    results = []
    for block_id in range(num_blocks):
        query_table = queries.filter(
            F.pmod(F.xxhash64("id"), F.lit(num_blocks)) == block_id
        ).toArrow()
        for batch in (
            query_table.combine_chunks().to_batches() if query_table.num_rows else ()
        ):
            block = spark.sparkContext.broadcast(batch)
            local_top_k = candidates.mapInArrow(
                partial(_top_k_in_partition, block, count), schema
            )
            results.append(checkpoint(select_top_k(local_top_k)))
            block.destroy()
    return reduce(
        DataFrame.union, results or [select_top_k(spark.createDataFrame([], schema))]
    )
