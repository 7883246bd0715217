"""Training data preparation shared by all description models."""

import math
import threading
from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark import RDD
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wagelens.ml import features
from wagelens.ml.sliced import partition_blocks
from wagelens.ml.sparse import pack_blocks
from wagelens.operators.distribution import join_summary
from wagelens.schema import SALARY
from wagelens.workspace import checkpoint

# Ratio of shard size to shard count. Both grow with the data until shards reach their maximum size.
_SHARD_SIZE_PER_SHARD = 1_000
_MAX_TEXTS_PER_SHARD = 250_000
# MLlib collects per-term sums to the driver on every iteration. That is cheapest up to this size.
_MAX_COLLECTED_TERMS = 2**14


class Learner(Protocol):
    """A learning algorithm and its hyperparameters."""

    def fit(self, training: "TrainingSet") -> Transformer:
        """Return a stage that adds ``prediction`` from ``features``."""


def constant_predictor(value: float) -> Transformer:
    """Return a stage that predicts ``value`` for every row."""
    return SQLTransformer(
        statement=f"SELECT *, double('{value!r}') AS prediction FROM __THIS__"
    )


def _digest(attributes: Sequence[str]) -> Column:
    """Hash a posting's model inputs into a compact join key to avoid shuffling the text."""
    return F.unhex(
        F.sha2(F.concat(F.to_json(F.struct(*attributes)), "description"), 256)
    )


def _shard_deterministically(texts: DataFrame, num_texts: int) -> DataFrame:
    """Repartition and sort texts by content hash, independently of file layout and cluster size.

    Seeded initialization, bootstrap sampling and long floating-point sums all depend on row
    partitioning and order. A deterministic layout makes training reproducible.
    """
    num_shards = max(
        math.sqrt(num_texts / _SHARD_SIZE_PER_SHARD),
        num_texts / _MAX_TEXTS_PER_SHARD,
        1,
    )
    return texts.repartition(math.ceil(num_shards), "digest").sortWithinPartitions(
        "digest"
    )


def aggregate_distinct_texts(
    postings: DataFrame, label: Column | str = SALARY, attributes: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate model inputs, with row count ``copies``, label count ``weight`` and mean label.

    Under squared error, duplicate inputs are equivalent to one weighted row with their mean label.
    Duplicates are common, so this greatly reduces the cost of tokenization and each training pass.
    Null labels, such as held-out ones, have no weight.
    """
    return checkpoint(
        postings.groupBy("description", *attributes).agg(
            F.count("*").alias("copies"),
            F.count(label).cast("double").alias("weight"),
            F.avg(label).alias("label"),
        )
    )


def fit_vocabulary(
    texts: DataFrame,
    attributes: Sequence[str] = (),
    labelled_terms_only: bool = False,
    max_terms: int = features.MAX_TERMS,
) -> DataFrame:
    """Fit a vocabulary on :func:`aggregate_distinct_texts` output, optionally labelled only."""
    count_col = "weight" if labelled_terms_only else "copies"
    tokenized = features.build_tokenizer(attributes).transform(
        texts.filter(F.col(count_col) > 0)
    )
    return features.vocabulary(features.count_terms(tokenized, count_col), max_terms)


def _compute_label_stats(examples: DataFrame) -> Row:
    label, weight = F.col("label"), F.col("weight")
    stats = examples.agg(
        F.sum(weight).alias("weight"),
        (F.sum(label * weight) / F.sum(weight)).alias("mean"),
        F.stddev_pop(label).alias("deviation"),
        F.min(label).alias("least"),
        F.max(label).alias("greatest"),
    )
    return stats.fillna(0).first()


class TrainingSet:
    """The output of :func:`aggregate_distinct_texts`, encoded as feature vectors over a vocabulary.

    Each distinct text is encoded once and reused to fit and score any number of learners.
    ``examples`` holds the labelled texts, ``labels`` holds summary statistics of their labels, and
    ``width`` is the size of the vocabulary ``terms``.
    """

    def __init__(
        self, texts: DataFrame, terms: DataFrame, attributes: Sequence[str] = ()
    ) -> None:
        self.terms = terms
        vectorizer, self.width = features.build_vectorizer(terms)
        self._encoder = [features.build_tokenizer(attributes), vectorizer]
        self._digest = _digest(attributes)
        encoded = PipelineModel(self._encoder).transform(
            texts.withColumn("digest", self._digest)
        )
        vectors = encoded.drop("description", "words", *attributes)
        self._encoded = checkpoint(_shard_deterministically(vectors, texts.count()))
        self.examples = self._encoded.filter(F.col("weight") > 0)
        self.labels = _compute_label_stats(self.examples)
        self._blocks: DataFrame | None = None
        self._placed_blocks: RDD | None = None
        self._packing = threading.RLock()

    @classmethod
    def of(
        cls,
        postings: DataFrame,
        label: Column | str = SALARY,
        attributes: Sequence[str] = (),
        labelled_terms_only: bool = False,
        max_terms: int = features.MAX_TERMS,
    ) -> "TrainingSet":
        """Fit a vocabulary and build a training set whose examples have a non-null ``label``."""
        texts = aggregate_distinct_texts(postings, label, attributes)
        terms = fit_vocabulary(texts, attributes, labelled_terms_only, max_terms)
        return cls(texts, terms, attributes)

    @property
    def blocks(self) -> DataFrame:
        """The examples packed for NumPy, as ``key``, ``terms``, ``label`` and ``weight``.

        Computed lazily and only once, even when several learners run concurrently.
        """
        with self._packing:
            if self._blocks is None:
                key = F.xxhash64("digest").alias("key")
                terms = features.term_indexes().alias("terms")
                self._blocks = checkpoint(
                    pack_blocks(self.examples.select(key, terms, "label", "weight"))
                )
            return self._blocks

    @property
    def placed_blocks(self) -> RDD:
        """The :attr:`blocks` partitioned by task, persisted once for all sliced models."""
        with self._packing:
            if self._placed_blocks is None:
                self._placed_blocks = partition_blocks(self.blocks)
            return self._placed_blocks

    @property
    def is_wide(self) -> bool:
        """Whether the vocabulary is large enough that a sliced model should be used."""
        return self.width > _MAX_COLLECTED_TERMS

    def fit(self, learner: Learner) -> Transformer:
        """Fit ``learner``, or predict the mean if there are no terms or the label is constant."""
        if self.width == 0 or self.labels.least == self.labels.greatest:
            return constant_predictor(self.labels.mean)
        return learner.fit(self)

    def model(self, learner: Learner) -> PipelineModel:
        """Fit ``learner`` and return an end-to-end pipeline that encodes and scores postings."""
        return PipelineModel([*self._encoder, self.fit(learner)])

    def score(
        self, postings: DataFrame, predictors: Mapping[str, Transformer]
    ) -> DataFrame:
        """Add each predictor's output, under its name, to the postings this set was built from."""
        scored = self._encoded
        for name, predictor in predictors.items():
            scored = predictor.transform(scored).withColumnRenamed("prediction", name)
        return self._join_back(postings, scored, *predictors)

    def encode(self, postings: DataFrame) -> DataFrame:
        """Add ``term_indexes`` to the postings this set was built from."""
        indexed = self._encoded.withColumn("term_indexes", features.term_indexes())
        return self._join_back(postings, indexed, "term_indexes")

    def _join_back(
        self, postings: DataFrame, texts: DataFrame, *columns: str
    ) -> DataFrame:
        keyed = postings.withColumn("digest", self._digest)
        lookup = texts.select("digest", "copies", *columns)
        joined = join_summary(
            keyed, lookup, ["digest"], "copies", spread_by="posting_id"
        )
        return joined.select(*postings.columns, *columns)
