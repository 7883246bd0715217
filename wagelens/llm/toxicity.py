"""Document toxicity scoring and toxic span detection.

A conditional random field (CRF) gives each word's marginal probability of being in a toxic span.
The document score is calibrated on their sum, the expected number of toxic words, and text length.

The CRF is trained on labelled spans. When only document-level labels are available, spans are
derived by marking the words of a toxic document that are significantly rarer in clean documents.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.llm.crf import (
    SPANS_TYPE,
    SpanTagger,
    fit_tagger,
    tokenize_words,
    tags_to_spans,
)
from wagelens.llm.documents import sample_labels
from wagelens.llm.lbfgs import minimise
from wagelens.llm.words import RollingHash, chunks, hash_strings, map_texts, mix64
from wagelens.workspace import checkpoint, checkpoint_to_parquet

_MIN_HASHES, _SHINGLE_WORDS = 4, 5
# Cue word thresholds: the minimum lift in toxic over clean documents, and the maximum expected
# number of false positives among all words with the same document frequency.
_MIN_LIFT, _MAX_FLUKES = 10.0, 0.2
# Smaller marginals are noise, which would sum to a whole toxic word in any very long text.
_MIN_MARGINAL = 0.005


def _compute_minhashes(texts: pa.Array) -> pa.Array:
    words = tokenize_words(texts)
    text_indices = words.text_numbers()
    starts = np.arange(len(words.codes))
    stops = np.minimum(starts + _SHINGLE_WORDS, words.bounds[text_indices + 1])
    shingles = RollingHash(hash_strings(words.vocabulary)[words.codes]).between(
        starts, stops
    )
    signatures = np.zeros((_MIN_HASHES, len(texts)), np.int64)
    for seed, row in enumerate(signatures):
        np.minimum.at(
            row,
            text_indices,
            mix64(shingles + np.uint64(seed)).view(np.int64) | -(2**63),
        )
    return pa.ListArray.from_arrays(
        _MIN_HASHES * np.arange(len(texts) + 1), signatures.T.ravel()
    )


def _sample_examples(
    documents: DataFrame, labels: DataFrame, per_class: int
) -> DataFrame:
    """Sample ``text`` and ``label`` for up to ``per_class`` documents per label.

    Near-duplicates are removed, as they would make every rare word of one toxic document look like
    a cue.
    """
    label = F.col("label").cast("boolean")
    toxic, clean = (
        sample_labels(labels.filter(condition), per_class)
        for condition in (label, ~label)
    )
    sampled_labels = (
        toxic.union(clean).groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = checkpoint_to_parquet(
        texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )
    min_hashes = map_texts(_compute_minhashes, "array<long>")
    hashed = checkpoint(examples.select("doc_id", F.explode(min_hashes).alias("hash")))
    min_ids = hashed.groupBy("hash").agg(F.min("doc_id").alias("first"))
    duplicates = (
        hashed.join(F.broadcast(min_ids), "hash")
        .filter("doc_id > first")
        .select("doc_id")
    )
    return checkpoint_to_parquet(
        examples.join(F.broadcast(duplicates), "doc_id", "left_anti")
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        words = tokenize_words(pc.utf8_lower(chunk["text"]))
        text_indices, codes = np.divmod(
            np.unique(words.text_numbers() << 32 | words.codes), 2**32
        )
        is_toxic = np.asarray(chunk["label"])[text_indices]
        vocab_size = len(words.vocabulary)
        yield pa.record_batch(
            {
                "word": words.vocabulary.cast(pa.string()),
                "toxic": np.bincount(codes[is_toxic], minlength=vocab_size),
                "clean": np.bincount(codes[~is_toxic], minlength=vocab_size),
            }
        )


def _find_cue_spans(texts: pa.Array, cues: pa.Array) -> pa.Array:
    words = tokenize_words(texts)
    return tags_to_spans(
        words, np.asarray(pc.is_in(pc.utf8_lower(words.vocabulary), cues))[words.codes]
    )


def derive_spans(examples: DataFrame) -> DataFrame:
    """Add ``spans`` to a bounded sample of ``text`` that has only a boolean ``label``."""
    label_counts = dict(examples.groupBy("label").count().collect())
    toxic_prior = (label_counts.get(True, 0) + 1) / (sum(label_counts.values()) + 2)
    counts = examples.mapInArrow(
        _count_document_frequencies, "word string, toxic long, clean long"
    )
    toxic = F.col("toxic")
    clean = F.col("clean")
    doc_freq = F.col("uses")
    counts = counts.groupBy("word").agg(
        F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean")
    )
    counts = checkpoint_to_parquet(counts.withColumn("uses", toxic + clean))
    # Safe to broadcast: at most one row per example.
    freq_histogram = F.broadcast(
        counts.groupBy(doc_freq).agg(F.count("*").alias("rivals"))
    )

    def log_likelihood_term(observed: Column, prior: float) -> Column:
        return observed * F.zeroifnull(F.log(observed / (prior * doc_freq)))

    has_min_lift = toxic / toxic_prior >= _MIN_LIFT * clean / (1 - toxic_prior)
    log_likelihood_ratio = log_likelihood_term(
        toxic, toxic_prior
    ) + log_likelihood_term(clean, 1 - toxic_prior)
    is_significant = log_likelihood_ratio >= F.log(F.col("rivals") / _MAX_FLUKES)
    cues = (
        counts.filter(has_min_lift).join(freq_histogram, "uses").filter(is_significant)
    )
    spans = map_texts(
        partial(_find_cue_spans, cues=cues.toArrow()["word"].combine_chunks()),
        SPANS_TYPE,
    )
    return examples.withColumn("spans", F.when(F.col("label"), spans))


def _tag_texts(texts: pa.Array, tagger: SpanTagger) -> pa.Array:
    words = tokenize_words(texts)
    marginals = tagger.marginals(words)
    thresholded = marginals * (marginals >= _MIN_MARGINAL)
    expected_counts = np.bincount(words.text_numbers(), thresholded, len(texts)).astype(
        float
    )
    fields = [
        np.diff(words.bounds),
        expected_counts,
        tags_to_spans(words, marginals >= 0.5),
    ]
    return pa.StructArray.from_arrays(fields, ["words", "toxic_words", "spans"])


def _tag_documents(
    documents: DataFrame, tagger: SpanTagger, keep_column: str
) -> DataFrame:
    return_type = f"struct<words: long, toxic_words: double, spans: {SPANS_TYPE}>"
    prediction = map_texts(partial(_tag_texts, tagger=tagger), return_type)
    return documents.select(keep_column, prediction.alias("found")).select(
        keep_column, "found.*"
    )


def _calibration_features() -> list[Column]:
    return [F.lit(1.0), F.log(F.col("toxic_words") + 0.1), F.log1p("words")]


def _fit_calibration(examples: DataFrame, label_counts: dict[bool, int]) -> list[float]:
    """Fit a ridge logistic regression, reweighting each class to its true proportion."""
    table = examples.select("label", *_calibration_features()).toArrow()
    labels = np.asarray(table[0], bool)
    features = np.column_stack(table.columns[1:])
    weights = np.zeros(len(labels))
    for label, count in label_counts.items():
        weights[labels == label] = count / max(np.count_nonzero(labels == label), 1)
    weights *= len(labels) / max(weights.sum(), 1)
    # Under the prior, one expected toxic word is enough to classify a document as toxic.
    prior = np.array([1.0, 2.0, 0.0])

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = features @ coefficients
        delta = coefficients - prior
        log_normalizer = np.logaddexp(0, log_odds)
        loss = weights @ (log_normalizer - labels * log_odds) + delta @ delta / 2
        return (
            loss,
            features.T @ (weights * (np.exp(log_odds - log_normalizer) - labels))
            + delta,
        )

    return minimise(
        objective, prior, weights @ features**2 + 1, tolerance=1e-9
    ).tolist()


@dataclass(frozen=True)
class ToxicityModel:
    tagger: SpanTagger
    coefficients: list[float]

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score``, expected ``toxic_words`` and ``spans`` for each input row.

        The score is the probability that the document is toxic, and depends only on its text. A
        text that is null or has no words scores zero. Spans are runs of words with a toxic
        probability of at least 0.5, given as code point offsets with exclusive ends.
        """
        terms = zip(self.coefficients, _calibration_features(), strict=True)
        probability = 1 / (
            1 + F.exp(-sum(coefficient * feature for coefficient, feature in terms))
        )
        score = F.when(F.col("words") > 0, probability).otherwise(0.0).alias("score")
        tagged_df = _tag_documents(documents, self.tagger, "doc_id")
        return tagged_df.select("doc_id", score, "toxic_words", "spans")


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, per_class: int = 2000
) -> ToxicityModel:
    """Fit a model on ``labels`` (``doc_id``, ``label``), with up to ``per_class`` documents each.

    Null labels are ignored, an id with conflicting labels is treated as toxic, and an id with
    several texts uses only one of them. Without toxic examples, no word is tagged.
    """
    labels = labels.select("doc_id", F.col("label").cast("boolean")).dropna()
    examples = _sample_examples(documents, labels, per_class)
    tagger = fit_tagger(checkpoint_to_parquet(derive_spans(examples)))
    label_counts = dict(labels.groupBy("label").count().collect())
    return ToxicityModel(
        tagger,
        _fit_calibration(_tag_documents(examples, tagger, "label"), label_counts),
    )
