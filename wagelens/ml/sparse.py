"""Sparse examples as flat NumPy arrays, for use inside tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Partial sums are emitted once per block, so blocks are as large as a task can comfortably process.
_BLOCK_BYTES = 2**24
# Approximate limit on the entries in a task's temporary arrays, regardless of block size.
_MAX_CHUNK_ENTRIES = 2**17

# Takes (running sums, model, examples) and adds the examples' contribution to the sums in place.
SumAccumulator = Callable[[np.ndarray, np.ndarray, pa.RecordBatch], None]


def pack_blocks(df: DataFrame) -> DataFrame:
    """Serialize rows into Arrow blocks, one per output row, to avoid reconverting on every pass."""

    def to_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        combined = pa.concat_batches(batches)
        stream = (
            combined.schema.serialize().to_pybytes() + combined.serialize().to_pybytes()
        )
        return pa.record_batch({"block": [stream]})

    def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            pending.append(batch)
            if sum(buffered.nbytes for buffered in pending) >= _BLOCK_BYTES:
                yield to_block(pending)
                pending = []
        if pending:
            yield to_block(pending)

    return df.mapInArrow(serialize, "block binary")


def deserialize_block(block: bytes | pa.Buffer) -> pa.RecordBatch:
    """Deserialize one block written by :func:`pack_blocks`."""
    return pa.ipc.open_stream(block).read_next_batch()


def iter_block_chunks(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split a block at row boundaries into chunks with a bounded number of rows and ``terms``."""
    end_offsets = np.cumsum(block["terms"].value_lengths().to_numpy() + 1)
    split_points = np.flatnonzero(np.diff(end_offsets // _MAX_CHUNK_ENTRIES)) + 1
    for start, stop in pairwise([0, *split_points.tolist(), len(block)]):
        yield block[start:stop]


def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize all blocks in a partition written by :func:`pack_blocks`."""
    for batch in batches:
        for block in batch["block"]:
            yield deserialize_block(block.as_buffer())


def sum_over_blocks(
    blocks: DataFrame, add: SumAccumulator, model: np.ndarray
) -> np.ndarray:
    """Aggregate all blocks with ``add`` and return the sums as a matrix of the model's shape."""
    broadcast_model = blocks.sparkSession.sparkContext.broadcast(
        np.asfortranarray(model)
    )
    names = [f"column_{i}" for i in range(model.shape[1])]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(broadcast_model.value.shape, order="F")
        for block in unpack(batches):
            for chunk in iter_block_chunks(block):
                add(total, broadcast_model.value, chunk)
        nonzero_rows = np.flatnonzero(total.any(axis=1))
        for rows in np.array_split(
            nonzero_rows, len(nonzero_rows) * len(names) // _MAX_CHUNK_ENTRIES + 1
        ):
            yield pa.record_batch(
                [rows, *(col[rows] for col in total.T)], names=["row", *names]
            )

    sums = blocks.mapInArrow(
        sum_partition, ", ".join(["row long", *(f"{n} double" for n in names)])
    )
    rows, *columns = sums.groupBy("row").agg(*map(F.sum, names)).toArrow().columns
    broadcast_model.destroy()
    total = np.zeros(model.shape)
    total[rows] = np.column_stack(columns)
    return total


class TermBatch:
    """Term index lists in COO format. Entry ``i`` means row ``rows[i]`` contains ``terms[i]``."""

    def __init__(self, term_lists: pa.Array) -> None:
        self.size = len(term_lists)
        self.lengths = term_lists.value_lengths().to_numpy()
        self.terms = term_lists.flatten().to_numpy().astype(np.intp)
        self.rows = np.repeat(np.arange(self.size), self.lengths)

    def times(self, matrix: np.ndarray, values: np.ndarray | float) -> np.ndarray:
        """Return ``X @ matrix``, where ``X`` is this batch with ``values`` as its entries."""
        sums = [
            np.bincount(self.rows, values * col[self.terms], self.size)
            for col in matrix.T
        ]
        return np.column_stack(sums).astype(float, copy=False)

    def add_transposed_times(
        self, total: np.ndarray, matrix: np.ndarray, values: np.ndarray | float
    ) -> None:
        """Add ``X.T @ matrix`` to ``total``, where ``X`` is this batch with entries ``values``."""
        for sums, col in zip(total.T, matrix.T, strict=True):
            np.add.at(sums, self.terms, values * col[self.rows])

    def columns(self, selected_terms: np.ndarray) -> np.ndarray:
        """Return each entry's index in the distinct ``selected_terms``, or -1 if absent."""
        lookup = np.full(
            max(self.terms.max(initial=0), selected_terms.max(initial=0)) + 1,
            -1,
            np.int32,
        )
        lookup[selected_terms] = np.arange(len(selected_terms))
        return lookup[self.terms]

    def presence(self, selected_terms: np.ndarray) -> np.ndarray:
        """Return a dense indicator matrix with one column per term in ``selected_terms``.

        The selected terms must be distinct.
        """
        columns = self.columns(selected_terms)
        matched = np.flatnonzero(columns >= 0)
        matrix = np.zeros((self.size, len(selected_terms)), bool)
        matrix[self.rows[matched], columns[matched]] = True
        return matrix
