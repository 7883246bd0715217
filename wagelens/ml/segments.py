"""Cluster postings into market segments by their description text."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import ElementwiseProduct, Normalizer
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.ml.features import term_indexes
from wagelens.ml.sliced import Slice, SlicedModel
from wagelens.ml.sparse import TermBatch
from wagelens.ml.training import TrainingSet, constant_predictor
from wagelens.operators.distribution import join_summary
from wagelens.schema import SALARY
from wagelens.workspace import checkpoint


def _normalized_tfidf_values(batch: TermBatch, rarity: np.ndarray) -> np.ndarray:
    """Return the TF-IDF value of each entry, L2-normalized per row."""
    values = rarity[batch.terms]
    norms = np.sqrt(np.bincount(batch.rows, values**2, batch.size))
    return values / np.where(norms > 0, norms, 1)[batch.rows]


def _nearest_center(
    batch: TermBatch, values: np.ndarray, centers: np.ndarray, squares: np.ndarray
) -> np.ndarray:
    return (squares - 2 * batch.times(centers, values)).argmin(1)


def _add_cluster_sums(
    rarity: Broadcast,
    squares: np.ndarray,
    total: np.ndarray,
    centers: np.ndarray,
    examples: pa.RecordBatch,
) -> None:
    """Add each example to the column of its nearest center. The last row holds cluster sizes."""
    batch = TermBatch(examples["terms"])
    weight = examples["weight"].to_numpy()
    values = _normalized_tfidf_values(batch, rarity.value)
    assignments = _nearest_center(batch, values, centers, squares)
    np.add.at(
        total, (batch.terms, assignments[batch.rows]), values * weight[batch.rows]
    )
    total[-1] += np.bincount(assignments, weight, len(squares))


def _init_centers(entries: list[tuple[np.ndarray, np.ndarray]], part: Slice) -> None:
    part.model = np.zeros((len(part.rows), len(entries)))
    for center, (terms, values) in zip(part.model.T, entries, strict=True):
        _, row_idx, value_idx = np.intersect1d(
            part.rows, terms, assume_unique=True, return_indices=True
        )
        center[row_idx] = values[value_idx]


def _update_centers(sizes: np.ndarray, part: Slice) -> None:
    """Set each center to the mean of its cluster. Empty clusters keep their previous center."""
    means = np.divide(part.sums, sizes, out=part.model.copy(), where=sizes > 0)
    part.model, part.moves = means, ((means - part.model) ** 2).sum(0)


class _ClusterAssigner(Transformer):
    """Adds the index of the nearest center as ``prediction``."""

    def __init__(self, centers: np.ndarray, rarity: np.ndarray) -> None:
        super().__init__()
        self.centers, self.rarity = centers, rarity

    def _transform(self, dataset: DataFrame) -> DataFrame:
        centers = self.centers
        idf = self.rarity
        sq_norms = (self.centers**2).sum(0)

        @F.arrow_udf("long")
        def predict(terms: pa.Array) -> pa.Array:
            batch = TermBatch(terms)
            return pa.array(
                _nearest_center(
                    batch, _normalized_tfidf_values(batch, idf), centers, sq_norms
                )
            )

        return dataset.withColumn("prediction", predict(term_indexes()))


def _fit_sliced_kmeans(
    kmeans: KMeans, points: DataFrame, training: TrainingSet, rarity: np.ndarray
) -> _ClusterAssigner:
    """Run k-means from the initial centers of ``kmeans``, keeping the centers on the executors."""
    initial_centers = kmeans.fit(points, {kmeans.maxIter: 0}).clusterCenters()
    width = training.width
    broadcast_idf = points.sparkSession.sparkContext.broadcast(rarity)
    model = SlicedModel(
        training.placed_blocks, width, len(initial_centers), shared_rows=1
    )
    model.step(
        partial(
            _init_centers, [(np.flatnonzero(c), c[c != 0]) for c in initial_centers]
        )
    )
    sq_norms = np.array([center @ center for center in initial_centers])
    for _ in range(kmeans.getMaxIter()):
        model.sum_over_examples(partial(_add_cluster_sums, broadcast_idf, sq_norms))
        sizes = model.total(lambda part: part.sums[part.rows == width].sum(0))
        model.step(partial(_update_centers, sizes))
        sq_norms, sq_shifts = model.total(
            lambda part: [(part.model**2).sum(0), part.moves]
        )
        if sq_shifts.max() <= kmeans.getTol() ** 2:
            break
    return _ClusterAssigner(model.fetch("model"), rarity)


def _fit_segments(training: TrainingSet, num_segments: int, seed: int) -> Transformer:
    """Cluster descriptions with k-means on L2-normalized TF-IDF vectors."""
    if training.width == 0:
        return constant_predictor(0.0)
    doc_freq = training.examples.agg(
        Summarizer.sum(F.col("features"), F.col("weight"))
    ).first()[0]
    idf = np.log((training.labels.weight + 1) / (doc_freq.toArray().round() + 1))
    tfidf_stages = [
        ElementwiseProduct(
            scalingVec=Vectors.dense(idf), inputCol="features", outputCol="rare"
        ),
        Normalizer(inputCol="rare", outputCol="direction"),
    ]
    points = PipelineModel(tfidf_stages).transform(training.examples)
    # The default k-means|| initialization favors distant points, which in text data are outliers.
    # Only the row solver handles fewer distinct points than clusters.
    kmeans = KMeans(
        featuresCol="direction",
        weightCol="weight",
        k=num_segments,
        initMode="random",
        solver="row",
        maxIter=30,
        seed=seed,
    )
    points = checkpoint(points.select("direction", "weight"))
    if training.is_wide:
        return _fit_sliced_kmeans(kmeans, points, training, idf)
    return PipelineModel([*tfidf_stages, kmeans.fit(points)])


def segment_market(curated: DataFrame, segments: int = 12, seed: int = 0) -> DataFrame:
    """Return each posting's ``segment``, with that segment's size and mean salary."""
    training = TrainingSet.of(curated, label=F.lit(0.0))
    scored = training.score(
        curated, {"segment": _fit_segments(training, segments, seed)}
    )
    assignments = checkpoint(
        scored.select("posting_id", F.col("segment").cast("int"), SALARY)
    )
    segment_stats = assignments.groupBy("segment").agg(
        F.count("*").alias("segment_postings"), F.avg(SALARY).alias("segment_salary")
    )
    enriched = join_summary(
        assignments, segment_stats, ["segment"], "segment_postings", "posting_id"
    )
    return enriched.select(
        "posting_id", "segment", "segment_postings", "segment_salary"
    )
