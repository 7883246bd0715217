"""Random forests and gradient boosting on wide, sparse binary features.

MLlib's trees store four bytes per row and feature, a megabyte per posting at the full vocabulary.
With binary features, a split is determined by the weight and label sum of the rows containing the
term, so each tree level needs one aggregation over the nonzero entries: tasks build partial
histograms, Spark groups them by vocabulary slice, and each slice emits its best split candidate
for every node. Every term is considered.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.ml.features import term_indexes
from wagelens.ml.sparse import TermBatch, iter_block_chunks, unpack
from wagelens.ml.training import TrainingSet

_NO_TERM = -1
# Cells are shuffled as packed bytes, since each pass has one per block, active node and term.
_CELL_DTYPE = np.dtype(
    [("node", "i4"), ("term", "i4"), ("weight", "f8"), ("total", "f8")]
)
_HISTOGRAM_SCHEMA = "tree long, slice long, nodes binary, terms binary"
_SPLIT_CANDIDATE_SCHEMA = "tree long, node long, gain double, term long, mean double, with_term double, without double"


class Trees:
    """Array-backed trees rooted at node 1. Rows with node n's term go to 2n + 1, others to 2n."""

    def __init__(self, count: int, depth: int, base: float, scale: float) -> None:
        self.depth = depth
        self.base = base
        self.scale = scale
        self.terms = np.full((count, 2 ** (depth + 1)), _NO_TERM)
        self.values = np.zeros(self.terms.shape)
        self.gains = np.zeros(self.terms.shape)

    def leaves(self, batch: TermBatch, count: int | None = None) -> np.ndarray:
        """Return each row's leaf index in every tree, or in the first ``count`` trees."""
        terms = self.terms[:count]
        used_terms = np.unique(terms.clip(min=0))
        presence = batch.presence(used_terms)
        columns = np.searchsorted(used_terms, terms)
        tree_offsets = np.arange(len(terms))[:, None] * terms.shape[1]
        row_offsets = np.arange(batch.size) * len(used_terms)
        nodes = np.ones((len(terms), batch.size), np.int32)
        for _ in range(self.depth):
            flat_idx = tree_offsets + nodes
            has_term = presence.take(row_offsets + columns.take(flat_idx))
            nodes = np.where(
                terms.take(flat_idx) != _NO_TERM, 2 * nodes + has_term, nodes
            )
        return nodes

    def predict(self, leaves: np.ndarray) -> np.ndarray:
        """Return the ensemble prediction from the first ``len(leaves)`` trees."""
        outputs = np.take_along_axis(self.values[: len(leaves)], leaves, 1)
        return self.base + self.scale * sum(outputs, np.zeros(leaves.shape[1]))


def _hash_to_uniform(keys: np.ndarray, *seeds: int) -> np.ndarray:
    """Hash each key to [0, 1) with SplitMix64, deterministically across tasks and retries."""
    hashed = keys.astype(np.uint64) + np.random.SeedSequence(seeds).generate_state(
        1, np.uint64
    )
    hashed *= np.uint64(0x9E3779B97F4A7C15)
    hashed = (hashed ^ (hashed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    hashed = (hashed ^ (hashed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (hashed >> np.uint64(11)) / 2.0**53


@dataclass(frozen=True)
class _GrowthConfig:
    """Settings for a group of trees trained together on the residuals of all preceding trees.

    Residuals are quantized to integer multiples of ``unit``. This makes their sums exact in any
    order, so ties between equally good splits are resolved the same way on every run.
    """

    growing: Sequence[int]
    unit: float
    seed: int
    term_share: float
    bootstrap: bool


def _serialize_cells(
    growth: _GrowthConfig, tree: int, histogram: np.ndarray, terms: np.ndarray
) -> bytes:
    """Serialize the non-empty histogram cells that pass per-node feature subsampling."""
    term_idx, nodes = np.nonzero(histogram[0])
    keys = ((histogram.shape[2] + nodes) << 32) + terms[term_idx]
    is_sampled = _hash_to_uniform(keys, growth.seed, tree) < growth.term_share
    term_idx = term_idx[is_sampled]
    nodes = nodes[is_sampled]
    cells = np.empty(len(nodes), _CELL_DTYPE)
    cells["node"], cells["term"] = nodes, terms[term_idx]
    cells["weight"], cells["total"] = histogram[:, term_idx, nodes]
    return cells.tobytes()


def _build_level_histograms(
    trees: Trees,
    growth: _GrowthConfig,
    level: int,
    width: int,
    slices: int,
    blocks: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield weight and residual sums for the active ``nodes`` and for each slice's ``terms``."""
    num_nodes = 2**level
    for examples in unpack(blocks):
        term_chunks = [chunk["terms"] for chunk in iter_block_chunks(examples)]
        is_present = np.zeros(width, bool)
        leaves = []
        predictions = []
        for batch in map(TermBatch, term_chunks):
            is_present[batch.terms] = True
            leaf_ids = trees.leaves(batch, growth.growing[-1] + 1)
            leaves.append(leaf_ids[growth.growing])
            predictions.append(trees.predict(leaf_ids[: growth.growing[0]]))
        residuals = examples["label"].to_numpy() - np.concatenate(predictions)
        present, cell_offsets = (
            np.flatnonzero(is_present),
            (np.cumsum(is_present) - 1) * num_nodes,
        )
        slice_indexes = [
            np.flatnonzero(present % slices == slice_id) for slice_id in range(slices)
        ]

        for tree, leaf_ids in zip(growth.growing, np.hstack(leaves), strict=True):
            weights = examples["weight"].to_numpy()
            if growth.bootstrap:
                # Seed per block so that every level and task retry uses the same bootstrap sample.
                seeds = [growth.seed, tree, abs(examples["key"][0].as_py())]
                weights = np.random.default_rng(seeds).poisson(weights)
            # Rows that reached a leaf at an earlier level get zero weight.
            weights, nodes = weights * (leaf_ids >= num_nodes), leaf_ids % num_nodes
            row_stats = np.array([weights, weights * np.rint(residuals / growth.unit)])
            node_stats = np.array(
                [np.bincount(nodes, values, num_nodes) for values in row_stats]
            )

            histogram, stop = np.zeros((2, len(present), num_nodes)), 0
            for terms in term_chunks:
                start = stop
                stop = stop + len(terms)
                lengths = terms.value_lengths().to_numpy()
                cells = cell_offsets.take(terms.flatten()) + np.repeat(
                    nodes[start:stop], lengths
                )
                for acc, values in zip(
                    histogram.reshape(2, -1), row_stats, strict=True
                ):
                    np.add.at(acc, cells, np.repeat(values[start:stop], lengths))
            packed = [
                _serialize_cells(growth, tree, histogram.take(idx, 1), present[idx])
                for idx in slice_indexes
            ]
            yield pa.record_batch(
                {
                    "tree": [tree] * slices,
                    "slice": range(slices),
                    "nodes": [node_stats.tobytes()] * slices,
                    "terms": packed,
                }
            )


def _find_best_splits(
    histograms: DataFrame, level: int, width: int, slices: int
) -> DataFrame:
    """Return each active node's mean and its best split per slice, by variance reduction."""
    num_nodes = 2**level

    def evaluate_slice(
        key: tuple, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tree, slice_id = (value.as_py() for value in key)
        node_stats = np.zeros((2, num_nodes))
        weights, totals = np.zeros((2, num_nodes, math.ceil(width / slices)))
        for batch in batches:
            for nodes, terms in zip(batch["nodes"], batch["terms"], strict=True):
                node_stats += np.frombuffer(nodes.as_py()).reshape(node_stats.shape)
                cells = np.frombuffer(terms.as_py(), _CELL_DTYPE)
                flat_idx = (
                    cells["node"] * np.intp(weights.shape[1]) + cells["term"] // slices
                )
                np.add.at(weights.ravel(), flat_idx, cells["weight"].astype(float))
                np.add.at(totals.ravel(), flat_idx, cells["total"].astype(float))

        candidates = []
        for node in np.flatnonzero(node_stats[0]):
            (node_weight, node_total), weight, total = (
                node_stats[:, node],
                weights[node],
                totals[node],
            )
            with np.errstate(divide="ignore", invalid="ignore"):
                right_mean, left_mean = total / weight, (node_total - total) / (
                    node_weight - weight
                )
                gain = (
                    weight
                    * (node_weight - weight)
                    / node_weight
                    * (right_mean - left_mean) ** 2
                )
            gain[(weight == 0) | (weight == node_weight)] = 0
            best = len(gain) - 1 - gain[::-1].argmax()
            candidates.append(
                {
                    "tree": tree,
                    "node": num_nodes + node,
                    "gain": gain[best],
                    "term": best * slices + slice_id,
                    "mean": node_total / node_weight,
                    "with_term": right_mean[best],
                    "without": left_mean[best],
                }
            )
        if candidates:
            yield pa.RecordBatch.from_pylist(candidates)

    return histograms.groupBy("tree", "slice").applyInArrow(
        evaluate_slice, _SPLIT_CANDIDATE_SCHEMA
    )


def _grow_trees(trees: Trees, growth: _GrowthConfig, training: TrainingSet) -> None:
    """Grow the trees in ``growth.growing`` in place, with one pass over the data per level."""
    blocks = training.blocks
    slices = min(
        blocks.rdd.getNumPartitions(),
        blocks.sparkSession.sparkContext.defaultParallelism,
    )
    for level in range(trees.depth):
        layout = level, training.width, slices
        histograms = blocks.mapInArrow(
            partial(_build_level_histograms, trees, growth, *layout), _HISTOGRAM_SCHEMA
        )
        # Sort so each node's best split is applied last: highest gain, then highest term index.
        candidates = sorted(_find_best_splits(histograms, *layout).collect())
        for tree, node, gain, term, mean, right_mean, left_mean in candidates:
            trees.values[tree, node] = mean * growth.unit
            if gain > 0:
                trees.terms[tree, node], trees.gains[tree, node] = term, gain
                trees.values[tree, 2 * node] = left_mean * growth.unit
                trees.values[tree, 2 * node + 1] = right_mean * growth.unit
        if not any(candidate.gain > 0 for candidate in candidates):
            return


def _residual_unit(training: TrainingSet) -> float:
    """Return the quantization step: a power of two near 1e-6 of the label standard deviation."""
    return 2.0 ** (math.frexp(training.labels.deviation)[1] - 20)


class TreeModel(Transformer):
    """Tree ensemble model that adds a ``prediction`` column clipped to the training label range."""

    def __init__(self, trees: Trees, least: float, greatest: float) -> None:
        super().__init__()
        self.trees, self.bounds = trees, (least, greatest)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees, bounds = self.trees, self.bounds

        @F.arrow_udf("double")
        def predict(terms: pa.Array) -> pa.Array:
            return pa.array(trees.predict(trees.leaves(TermBatch(terms))).clip(*bounds))

        return dataset.withColumn("prediction", predict(term_indexes()))


@dataclass(frozen=True)
class RandomForest:
    """Random forest regressor with bootstrap sampling and per-node feature subsampling.

    All trees are trained together, so fitting takes ``depth`` passes. A text with n duplicates gets
    a Poisson(n) weight, which is equivalent to sampling each of its postings independently.
    """

    trees: int = 20
    depth: int = 5
    term_share: float = 1 / 3
    seed: int = 0

    def fit(self, training: TrainingSet) -> TreeModel:
        labels = training.labels
        unit = _residual_unit(training)
        trees = Trees(self.trees, self.depth, labels.mean, 1 / self.trees)
        growth = _GrowthConfig(
            range(self.trees), unit, self.seed, self.term_share, bootstrap=True
        )
        _grow_trees(trees, growth, training)
        return TreeModel(trees, labels.least, labels.greatest)


@dataclass(frozen=True)
class BoostedTrees:
    """Gradient-boosted tree regressor with squared-error loss.

    Fitting takes ``trees * depth`` passes.
    """

    trees: int = 20
    depth: int = 4
    step_size: float = 0.5
    term_share: float = 1.0
    seed: int = 0

    def fit(self, training: TrainingSet) -> TreeModel:
        labels = training.labels
        unit = _residual_unit(training)
        trees = Trees(self.trees, self.depth, labels.mean, self.step_size)
        for tree in range(self.trees):
            growth = _GrowthConfig(
                [tree], unit, self.seed, self.term_share, bootstrap=False
            )
            _grow_trees(trees, growth, training)
        return TreeModel(trees, labels.least, labels.greatest)


def term_importance(
    training: TrainingSet, learner: RandomForest | BoostedTrees
) -> DataFrame:
    """Fit ``learner`` and return each split term's share of the total variance reduction."""
    model = training.fit(learner)
    trees = model.trees if isinstance(model, TreeModel) else Trees(0, 0, 0, 0)
    is_split = trees.terms != _NO_TERM
    gain_shares = trees.gains[is_split] / trees.gains.sum()
    splits = pa.table({"term_index": trees.terms[is_split], "share": gain_shares})
    return (
        training.terms.join(
            training.terms.sparkSession.createDataFrame(splits), "term_index"
        )
        .groupBy("term", "postings")
        .agg(F.count("*").alias("splits"), F.sum("share").alias("importance"))
    )
