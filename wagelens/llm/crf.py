"""A linear-chain conditional random field (CRF) that tags each word as inside or outside a span.

See Lafferty, McCallum and Pereira (ICML 2001). Tags are binary, so the score of a tag sequence is
the sum of the tagged words' feature weights plus a coupling weight per adjacent tagged pair. The
likelihood is maximised with L-BFGS; each task sums the gradient over its own partition.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.llm.lbfgs import minimise
from wagelens.llm.words import (
    WordSequence,
    replace_symbols_with_spaces,
    build_byte_classes,
    chunks,
    hash_strings,
    expand_runs,
)
from wagelens.workspace import checkpoint

SPANS_TYPE = "array<struct<start: long, end: long>>"

_ALPHANUMERIC_CLASSES = build_byte_classes(rb"[A-Za-z0-9\x80-\xFF]")
_STEM_LENGTH = 5
# Four feature templates per word: the word, its stem, the previous word and the next word.
_TEMPLATES, _BEFORE, _AFTER = 4, 2, 3
# The first three weights are reserved. Unknown features map to a weight that is fixed at zero.
_UNKNOWN, _BIAS, _COUPLING, _FIRST_FEATURE = range(4)
_MAX_SCORE = 40.0
# Prior log odds that a word is tagged.
_PRIOR_BIAS = -8.0
_TEXT_BYTES_PER_TASK = 2**21


def tokenize_words(texts: pa.Array) -> WordSequence:
    return WordSequence(replace_symbols_with_spaces(texts), _ALPHANUMERIC_CLASSES)


def tags_to_spans(words: WordSequence, tags: np.ndarray) -> pa.ListArray:
    """Convert each text's runs of tagged words to spans of code point offsets (end exclusive)."""
    is_boundary = words.breaks()
    is_boundary[1:-1] |= tags[1:] != tags[:-1]
    first_words = np.flatnonzero(tags & is_boundary[:-1])
    last_words = np.flatnonzero(tags & is_boundary[1:])
    text_indices = np.searchsorted(words.bounds, first_words, side="right") - 1
    endpoints = [
        words.code_points(offsets, text_indices)
        for offsets in (words.starts[first_words], words.stops[last_words])
    ]
    spans = pa.StructArray.from_arrays(endpoints, ["start", "end"])
    return pa.ListArray.from_arrays(np.searchsorted(first_words, words.bounds), spans)


def _spans_to_tags(words: WordSequence, spans: pa.ListArray) -> np.ndarray:
    """Return a boolean mask of the words that start inside a span of their text."""
    text_indices = words.text_numbers()
    word_positions = text_indices << 32 | words.code_points(words.starts, text_indices)
    span_text_indices, _ = expand_runs(
        pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    num_opened, num_closed = (
        np.searchsorted(
            np.sort(span_text_indices << 32 | endpoints.to_numpy()),
            word_positions,
            side="right",
        )
        for endpoints in spans.flatten().flatten()
    )
    return num_opened > num_closed


def _extract_features(
    words: WordSequence, map_keys: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return a (template, word) matrix of mapped feature keys, with zero for absent features."""
    lowercased = pc.utf8_lower(words.vocabulary)
    word_hashes = hash_strings(lowercased).view(np.int64)
    stem_hashes = hash_strings(
        pc.utf8_slice_codeunits(lowercased, 0, _STEM_LENGTH)
    ).view(np.int64)
    keys = (
        np.stack([word_hashes, stem_hashes, word_hashes, word_hashes])
        ^ np.arange(_TEMPLATES)[:, None]
    )
    features = map_keys(keys).take(words.codes, axis=1)
    breaks = words.breaks()
    features[_BEFORE] = np.roll(features[_BEFORE], 1) * ~breaks[:-1]
    features[_AFTER] = np.roll(features[_AFTER], -1) * ~breaks[1:]
    return features


def _lookup_weight_indices(keys: np.ndarray, known: np.ndarray) -> np.ndarray:
    indices = pc.add(pc.index_in(keys.ravel(), pa.array(known)), _FIRST_FEATURE)
    return indices.fill_null(_UNKNOWN).to_numpy().reshape(keys.shape)


def _solve_mobius_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + 1), x[-1] = 0, in log(n) vectorised steps.

    Möbius transformations are closed under composition, so composing adjacent pairs halves the
    sequence at each level of recursion.
    """
    if len(a) < 2:
        return b
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    x = np.empty(len(a))
    x[0] = b[0]
    x[odd] = _solve_mobius_recurrence(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    x[2::2] = (a[2::2] * x[1:-1:2] + b[2::2]) / (c[2::2] * x[1:-1:2] + 1)
    return x


class ForwardBackward:
    """Exact inference over concatenated sequences. Messages are the odds of tagged to untagged."""

    def __init__(self, scores: np.ndarray, coupling: float, breaks: np.ndarray) -> None:
        self._own = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
        self._joint = math.exp(np.clip(coupling, -_MAX_SCORE, _MAX_SCORE))
        self._linked = ~breaks

        def compute_messages(
            unary_potentials: np.ndarray, is_linked: np.ndarray
        ) -> np.ndarray:
            return _solve_mobius_recurrence(
                unary_potentials * self._joint * is_linked,
                unary_potentials,
                is_linked.astype(float),
            )

        self._forward = compute_messages(self._own, self._linked[:-1])
        self._backward = compute_messages(self._own[::-1], self._linked[:0:-1])[::-1]

    def marginals(self) -> np.ndarray:
        odds = self._forward * self._backward / self._own
        return odds / (1 + odds)

    def log_partition(self) -> float:
        return np.log1p(self._forward).sum()

    def expected_tagged_pairs(self) -> float:
        forward = self._forward[:-1]
        backward = self._backward[1:]
        both_tagged = self._joint * forward * backward
        return (both_tagged / (1 + forward + backward + both_tagged))[
            self._linked[1:-1]
        ].sum()


@dataclass(frozen=True)
class SpanTagger:
    feature_keys: np.ndarray
    weights: np.ndarray

    def marginals(self, words: WordSequence) -> np.ndarray:
        """Return the probability that each word is inside a span."""
        weights = self.weights
        scores = _extract_features(
            words, lambda keys: weights[_lookup_weight_indices(keys, self.feature_keys)]
        )
        scores = scores.sum(axis=0) + weights[_BIAS]
        return ForwardBackward(scores, weights[_COUPLING], words.breaks()).marginals()


def _extract_tagged_features(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        words = tokenize_words(chunk["text"])
        keys = _extract_features(words, np.asarray)[
            :, _spans_to_tags(words, chunk["spans"])
        ]
        yield pa.record_batch({"key": keys[keys != 0]})


def _encode_examples(
    batches: Iterator[pa.RecordBatch], known: np.ndarray
) -> Iterator[pa.RecordBatch]:
    for chunk in chunks(batches):
        words = tokenize_words(chunk["text"])
        weight_indices = _extract_features(
            words, partial(_lookup_weight_indices, known=known)
        ).astype(np.int32)
        tags = _spans_to_tags(words, chunk["spans"])
        arrays = {"places": weight_indices, "tags": tags, "breaks": words.breaks()}
        yield pa.record_batch(
            {name: [array.tobytes()] for name, array in arrays.items()}
        )


def _compute_loss_and_gradient(
    batches: Iterator[pa.RecordBatch], weights: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Compute the negative log-likelihood and its gradient for one partition."""
    loss, gradient = 0.0, np.zeros(len(weights))
    for block in (block for batch in batches for block in batch.to_pylist()):
        weight_indices = np.frombuffer(block["places"], np.int32).reshape(
            _TEMPLATES, -1
        )
        tags = np.frombuffer(block["tags"], bool)
        breaks = np.frombuffer(block["breaks"], bool)
        scores = weights[weight_indices].sum(axis=0) + weights[_BIAS]
        inference = ForwardBackward(scores, weights[_COUPLING], breaks)
        num_tagged_pairs = np.count_nonzero(tags[1:] & tags[:-1] & ~breaks[1:-1])
        loss += inference.log_partition() - np.minimum(scores[tags], _MAX_SCORE).sum()
        loss -= min(weights[_COUPLING], _MAX_SCORE) * num_tagged_pairs
        residuals = inference.marginals() - tags
        gradient += sum(
            np.bincount(row, residuals, len(weights)) for row in weight_indices
        )
        gradient[_BIAS] += residuals.sum()
        gradient[_COUPLING] += inference.expected_tagged_pairs() - num_tagged_pairs
    gradient[_UNKNOWN] = 0
    yield pa.record_batch({"loss": [loss], "gradient": [gradient.tobytes()]})


def fit_tagger(
    examples: DataFrame, l2_penalty: float = 0.1, tolerance: float = 1e-3
) -> SpanTagger:
    """Train a tagger on a materialised, bounded sample of ``text`` with labelled ``spans``.

    Only features that occur at least twice on tagged words are used. ``l2_penalty`` is the L2
    regularisation strength. Training stops when a step's predicted relative decrease in the loss
    falls below ``tolerance``.
    """
    total_bytes = examples.agg(F.zeroifnull(F.sum(F.octet_length("text")))).first()[0]
    examples = examples.select("text", F.col("spans").cast(SPANS_TYPE))
    examples = examples.repartition(total_bytes // _TEXT_BYTES_PER_TASK + 1)
    feature_counts = (
        examples.mapInArrow(_extract_tagged_features, "key long").groupBy("key").count()
    )
    feature_counts = feature_counts.filter("count >= 2").toArrow().sort_by("key")
    keys = feature_counts["key"].to_numpy()
    counts = feature_counts["count"].to_numpy()
    encode = partial(_encode_examples, known=keys)
    encoded_df = checkpoint(
        examples.mapInArrow(encode, "places binary, tags binary, breaks binary")
    )

    approx_tagged_words = counts.sum() / _TEMPLATES + 1
    hessian_diagonal = np.concatenate(
        [np.full(_FIRST_FEATURE, approx_tagged_words), counts]
    )
    prior = np.zeros(len(hessian_diagonal))
    prior[_BIAS] = _PRIOR_BIAS

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        compute_partition_loss = partial(_compute_loss_and_gradient, weights=weights)
        partial_sums = encoded_df.mapInArrow(
            compute_partition_loss, "loss double, gradient binary"
        )
        deviation = weights - prior
        loss = l2_penalty * deviation @ deviation / 2
        gradient = l2_penalty * deviation
        for row in partial_sums.collect():
            loss = loss + row.loss
            gradient = gradient + np.frombuffer(row.gradient)
        return loss, gradient

    return SpanTagger(keys, minimise(objective, prior, hessian_diagonal, tolerance))
