"""Select documents that resemble a target corpus using importance resampling.

See Xie et al., "Data Selection for Language Models via Importance Resampling" (NeurIPS 2023). Two
bag-of-n-grams models are fitted on hashed unigrams and bigrams: one on the target and one on the
full raw corpus. A document's log weight is its log-likelihood ratio under the two. Adding Gumbel
noise and taking the top k samples k documents without replacement, in proportion to their weights.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.llm.documents import sample_labels, deterministic_uniform
from wagelens.llm.words import (
    WordSequence,
    build_byte_classes,
    chunks,
    hash_strings,
    map_texts,
    mix64,
)
from wagelens.operators.ordering import with_prefix_sum
from wagelens.workspace import checkpoint_to_parquet

_WORD_AND_PUNCT_CLASSES = build_byte_classes(
    rb"[A-Za-z0-9\x80-\xFF]", rb"[^\x20\x09-\x0D]"
)
_WORD_CLASS = 1
# Sentinel token hashes for the start of a text and for a word that repeats the previous word.
_START, _REPEAT = 1, 2
# Log ratios use fixed-point arithmetic, so a text's sum does not depend on its batch.
_FIXED_POINT_SCALE = 2**20
# Log weights of longer texts are normalised to this many tokens to avoid length bias.
PASSAGE_TOKENS = 128


def _hash_ngrams(
    texts: pa.Array, buckets: int
) -> tuple[WordSequence, np.ndarray, np.ndarray]:
    """Return the tokens of ``texts`` and the buckets of the unigram and bigram ending at each."""
    words = WordSequence(texts, _WORD_AND_PUNCT_CLASSES)
    token_hashes = hash_strings(words.vocabulary)[words.codes]
    is_text_start = words.breaks()[:-1]
    word_indices = np.flatnonzero(words.kinds == _WORD_CLASS)
    is_same_text = np.diff(words.text_numbers()[word_indices]) == 0
    token_hashes[
        word_indices[1:][is_same_text & (np.diff(words.codes[word_indices]) == 0)]
    ] = _REPEAT
    previous_hashes = np.roll(token_hashes, 1)
    previous_hashes[is_text_start] = _START
    bigram_hashes = mix64(previous_hashes) + token_hashes
    return (
        words,
        (token_hashes % buckets).view(np.int64),
        (bigram_hashes % buckets).view(np.int64),
    )


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    raw_counts, target_counts = np.zeros((2, buckets), np.int64)
    for chunk in chunks(batches):
        words, *ngrams = _hash_ngrams(chunk["text"], buckets)
        in_target = np.repeat(np.asarray(chunk["is_target"]), np.diff(words.bounds))
        for bucket_ids in ngrams:
            raw_counts += np.bincount(bucket_ids, minlength=buckets)
            target_counts += np.bincount(bucket_ids[in_target], minlength=buckets)
    nonempty_buckets = np.flatnonzero(raw_counts)
    yield pa.record_batch(
        {
            "bucket": nonempty_buckets,
            "raw": raw_counts[nonempty_buckets],
            "target": target_counts[nonempty_buckets],
        }
    )


def fit_log_ratios(texts: DataFrame, buckets: int) -> np.ndarray:
    """Estimate log(target probability / raw probability) per bucket.

    ``texts`` needs ``text`` and ``is_target`` columns. The target model is smoothed towards the
    raw model, so all log ratios are zero if there are no target rows.
    """
    partial_counts = texts.select("text", "is_target").mapInArrow(
        partial(_count_ngrams, buckets=buckets), "bucket long, raw long, target long"
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("raw"), F.sum("target")).toArrow()
    )
    raw_counts, target_counts = np.zeros((2, buckets))
    raw_counts[totals[0]], target_counts[totals[0]] = totals[1], totals[2]
    raw_probs = (raw_counts + 1) / (raw_counts.sum() + buckets)
    target_probs = (target_counts + buckets * raw_probs) / (
        target_counts.sum() + buckets
    )
    return np.log(target_probs / raw_probs)


def _compute_log_weights(texts: pa.Array, scaled_ratios: np.ndarray) -> pa.Array:
    words, unigrams, bigrams = _hash_ngrams(texts, len(scaled_ratios))
    prefix_sums = np.concatenate(
        [[0], np.cumsum(scaled_ratios[unigrams] + scaled_ratios[bigrams])]
    )
    num_passages = np.maximum(np.diff(words.bounds) / PASSAGE_TOKENS, 1)
    return pa.array(
        np.diff(prefix_sums[words.bounds]) / _FIXED_POINT_SCALE / num_passages
    )


def _find_best_threshold(examples: pa.Table) -> float:
    """Return the ``key`` threshold that minimises false negatives plus false positives."""
    examples = examples.sort_by([("key", "ascending"), ("label", "descending")])
    keys = np.concatenate([[-np.inf], examples["key"], [np.inf]])
    errors = np.concatenate([[0], np.cumsum(np.where(examples["label"], 1, -1))])
    split_index = errors.argmin()
    return float(keys[split_index : split_index + 2].mean()) if split_index else -np.inf


class ImportanceSample:
    """A Gumbel top-k sample of ``documents``, with importance weights learned from ``labels``.

    ``labels`` has ``doc_id`` and a ``label`` that is true or 1 for good (positive) documents. At
    most ``max_labels`` labels are used, but the raw model and the ranking cover every document.
    The labels are split in half, and the positives in the training half form the target. Unless
    ``size`` specifies k, it is set to the rank that best separates positives from negatives in the
    holdout half. If the holdout has no negatives, all documents are selected.

    Null and blank texts have a log weight of zero. Rows with a null id are ranked normally.
    Duplicate rows tie, and all rows tied at rank k are selected. Texts are scanned but never
    shuffled.
    """

    def __init__(
        self,
        documents: DataFrame,
        labels: DataFrame,
        size: int | None = None,
        buckets: int = 2**14,
        max_labels: int = 100_000,
        seed: int = 0,
    ) -> None:
        sampled_labels = F.broadcast(sample_labels(labels, max_labels))
        is_holdout = F.pmod(F.hash("doc_id"), F.lit(2)) == 0
        is_target = F.coalesce(F.col("label") & ~is_holdout, F.lit(False))
        texts = documents.select("doc_id", "text").join(
            sampled_labels, "doc_id", "left"
        )
        log_ratios = fit_log_ratios(texts.withColumn("is_target", is_target), buckets)

        score_texts = partial(
            _compute_log_weights,
            scaled_ratios=np.rint(log_ratios * _FIXED_POINT_SCALE).astype(np.int64),
        )
        self._with_texts = documents.select(
            F.struct("*").alias("document"),
            "doc_id",
            map_texts(score_texts, "double").alias("log_weight"),
            (-F.log(-F.log(deterministic_uniform("importance", seed)))).alias("noise"),
        ).withColumn("key", F.col("log_weight") + F.col("noise"))
        self._keys = checkpoint_to_parquet(
            self._with_texts.select("doc_id", "log_weight", "key")
        )

        if size is None:
            holdout_df = self._keys.join(sampled_labels, "doc_id").filter(is_holdout)
            holdout_df = holdout_df.groupBy("doc_id", "label").agg(
                F.max("key").alias("key")
            )
            size = self._keys.filter(
                F.col("key") > _find_best_threshold(holdout_df.toArrow())
            ).count()
        self.size = size
        sort_keys_df = self._keys.withColumn("order", -F.col("key"))
        ranked_df = with_prefix_sum(
            sort_keys_df, ["order", "doc_id"], F.lit(1), "ahead"
        )
        self._ranked = ranked_df.select(
            *self._keys.columns, (F.col("ahead") + 1).alias("rank")
        )
        min_selected_key = (
            self._ranked.filter(F.col("rank") <= size).agg(F.min("key")).first()[0]
        )
        self._is_selected = (
            F.lit(False)
            if min_selected_key is None
            else F.col("key") >= min_selected_key
        )

    def ranking(self) -> DataFrame:
        """Return ``log_weight``, the noisy ``key``, ``rank`` and ``selected`` per input row."""
        return self._ranked.withColumn("selected", self._is_selected)

    def documents(self) -> DataFrame:
        """Return the selected rows with all columns. Weights are recomputed to avoid a shuffle."""
        return self._with_texts.filter(self._is_selected).select("document.*")
