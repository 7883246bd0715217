"""Model-parallel training that keeps the parameters on the executors.

A model has one row per term, and rows are assigned to slices round-robin. In each pass, a slice
sends every task the rows its examples use and receives that task's partial sums for those rows.
Updates run on the slices, so the driver collects only a few aggregates per pass and fetches the
model once, at the end.

This uses RDDs because a DataFrame join would reshuffle the examples in every pass.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from types import SimpleNamespace

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from wagelens.ml.sparse import SumAccumulator, deserialize_block, iter_block_chunks

# Named arrays aligned with the slice's ``rows``. ``sums`` holds the result of the latest pass.
Slice = SimpleNamespace
UpdateStep = Callable[[Slice], None]

# Every task exchanges rows with every slice, so each takes several shards to limit shuffle traffic.
_SHARDS_PER_TASK = 4
_PASSES_PER_CHECKPOINT = 10


def partition_blocks(blocks: DataFrame) -> RDD:
    """Partition and persist blocks, keyed by the id of the task that reads them in every pass."""
    tasks = math.ceil(blocks.rdd.getNumPartitions() / _SHARDS_PER_TASK)
    keyed_blocks = blocks.rdd.mapPartitionsWithIndex(
        lambda shard, rows: ((shard % tasks, row.block) for row in rows)
    )
    return keyed_blocks.partitionBy(tasks).persist(StorageLevel.DISK_ONLY)


def _run_first_pass(
    add: SumAccumulator,
    shape: tuple[int, int],
    width: int,
    tasks: int,
    task: int,
    blocks: Iterable,
) -> Iterator[tuple]:
    """Send each slice a task's partial sums for an all-zero model and the row indexes it uses."""
    model = np.zeros(shape, order="F")
    total = np.zeros(shape, order="F")
    is_used = np.arange(shape[0]) >= width
    for _, block in blocks:
        for examples in iter_block_chunks(deserialize_block(block)):
            is_used[examples["terms"].flatten().to_numpy()] = True
            add(total, model, examples)
    for owner in range(tasks):
        indexes = np.flatnonzero(is_used[owner::tasks]).astype(np.int32)
        yield owner, ("sums", (task, indexes, total[owner::tasks][indexes]))


def _run_next_pass(
    add: SumAccumulator, shape: tuple[int, int], tasks: int, task: int, inbox: Iterable
) -> Iterator[tuple]:
    """Compute a task's partial sums. ``inbox`` yields its model rows, then streams its blocks."""
    model = np.zeros(shape, order="F")
    total = np.zeros(shape, order="F")
    inbox, indexes_by_owner = iter(inbox), {}
    for _ in range(tasks + 1):
        _, (kind, payload) = next(inbox)
        if kind == "rows":
            owner, indexes_by_owner[owner], values = payload
            model[owner::tasks][indexes_by_owner[owner]] = values
    for _, block in inbox:
        for examples in iter_block_chunks(deserialize_block(block)):
            add(total, model, examples)
    for owner, indexes in indexes_by_owner.items():
        yield owner, ("sums", (task, indexes, total[owner::tasks][indexes]))


def _update_slice(
    shape: tuple[int, int],
    tasks: int,
    steps: Sequence[UpdateStep],
    owner: int,
    inbox: Iterable,
) -> Iterator[tuple]:
    """Merge partial sums, apply pending steps, and yield the slice with each task's row indexes."""
    part = Slice(rows=np.arange(owner, shape[0], tasks))
    task_results = []
    for _, (kind, payload) in inbox:
        if kind == "slice":
            part = payload
        elif kind == "sums":
            task_results.append(payload)
    task_results.sort(key=lambda result: result[0])
    part.sums = np.zeros((len(part.rows), shape[1]))
    for _, indexes, sums in task_results:
        part.sums[indexes] += sums
    for step in steps:
        step(part)
    yield owner, part, [indexes for _, indexes, _ in task_results]


def _emit_model_rows(
    owner: int, part: Slice, indexes_by_task: Sequence[np.ndarray]
) -> Iterator[tuple]:
    del part.sums
    yield owner, ("slice", part)
    for task, indexes in enumerate(indexes_by_task):
        yield task, ("rows", (owner, indexes, part.model[indexes]))


class SlicedModel:
    """A distributed matrix with ``width`` term rows, plus ``shared_rows`` used by all examples.

    ``blocks`` come from :func:`partition_blocks`. Each slice starts with the ``sums`` computed by
    ``initial_add``. A step must initialize its ``model`` before :meth:`sum_over_examples` runs.
    """

    def __init__(
        self,
        blocks: RDD,
        width: int,
        columns: int,
        shared_rows: int = 0,
        initial_add: SumAccumulator = lambda total, model, examples: None,
        initial_columns: int = 0,
    ) -> None:
        self._blocks = blocks
        self._tasks = blocks.getNumPartitions()
        self._shape = (width + shared_rows, columns)
        self._sums_shape = (width + shared_rows, initial_columns)
        first_pass = partial(
            _run_first_pass, initial_add, self._sums_shape, width, self._tasks
        )
        self._inbox = blocks.mapPartitionsWithIndex(first_pass).partitionBy(self._tasks)
        self._steps: list[UpdateStep] = []
        self._passes = 0

    def step(self, update: UpdateStep) -> None:
        """Queue an in-place update of every slice. It runs lazily, so bind any values it needs."""
        self._steps.append(update)

    def sum_over_examples(self, add: SumAccumulator) -> None:
        """Run one pass with the current ``model`` and store the result in each slice's ``sums``."""
        messages = (
            self._slices()
            .flatMap(lambda state: _emit_model_rows(*state))
            .partitionBy(self._tasks)
        )
        self._passes += 1
        if self._passes % _PASSES_PER_CHECKPOINT == 0:
            messages.checkpoint()
            messages.count()
        # A union of co-partitioned RDDs merges matching partitions without a shuffle.
        run_pass = partial(_run_next_pass, add, self._shape, self._tasks)
        partial_sums = (
            messages.union(self._blocks)
            .mapPartitionsWithIndex(run_pass)
            .partitionBy(self._tasks)
        )
        self._inbox, self._sums_shape, self._steps = (
            messages.union(partial_sums),
            self._shape,
            [],
        )

    def total(self, stats_fn: Callable[[Slice], Sequence | np.ndarray]) -> np.ndarray:
        """Sum ``stats_fn`` over all slices. Its results are collected, so keep them small."""
        return np.sum(
            self._slices().map(lambda state: stats_fn(state[1])).collect(), axis=0
        )

    def fetch(self, name: str) -> np.ndarray:
        """Collect the named array from all slices and reassemble it on the driver."""
        parts = self._slices().map(lambda state: getattr(state[1], name)).collect()
        result = np.zeros((self._shape[0], *parts[0].shape[1:]), order="F")
        for owner, part in enumerate(parts):
            result[owner :: self._tasks] = part
        return result

    def _slices(self) -> RDD:
        update = partial(
            _update_slice, self._sums_shape, self._tasks, tuple(self._steps)
        )
        return self._inbox.mapPartitionsWithIndex(update)
