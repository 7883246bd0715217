"""Tests for exact CRF inference and toxicity model generalisation."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, create_df
from tests.support import sample_dir
from wagelens.llm.crf import (
    SPANS_TYPE,
    ForwardBackward,
    fit_tagger,
    tokenize_words,
    tags_to_spans,
)
from wagelens.llm.queries import read_table, toxicity_scores
from wagelens.llm.toxicity import fit_toxicity

LABELS_SCHEMA = "doc_id long, label int"


@pytest.mark.parametrize(
    ("length", "coupling"), [(1, 0.0), (2, 3.0), (7, -2.0), (10, 1.5)]
)
def test_forward_backward_matches_brute_force_enumeration(length, coupling):
    scores = np.random.default_rng(length).normal(0, 3, length)
    boundaries = np.isin(np.arange(length + 1), [0, 4, length])
    tag_sequences = np.array(list(product([0, 1], repeat=length)))
    pair_counts = (tag_sequences[:, 1:] * tag_sequences[:, :-1]) @ ~boundaries[1:-1]
    weights = np.exp(tag_sequences @ scores + coupling * pair_counts)
    inference = ForwardBackward(scores, coupling, boundaries)
    assert inference.log_partition() == pytest.approx(np.log(weights.sum()))
    assert inference.marginals() == pytest.approx(
        weights @ tag_sequences / weights.sum()
    )
    assert inference.expected_tagged_pairs() == pytest.approx(
        weights @ pair_counts / weights.sum()
    )


def test_tagger_learns_context_from_labelled_spans(spark):
    # Synthetic data: two words that are toxic only when adjacent.
    rows = [
        (
            f"é {generate_text(n, 9)} rotten {generate_text(-n, 9)} turnip {generate_text(n, 5)}",
            None,
        )
        for n in range(80)
    ]
    for n in range(80, 160):
        start = len(generate_text(n, 9)) + 1
        rows.append(
            (
                f"{generate_text(n, 9)} rotten turnip {generate_text(-n, 9)}",
                [(start, start + 13)],
            )
        )
    tagger = fit_tagger(create_df(spark, f"text string, spans {SPANS_TYPE}", rows))
    words = tokenize_words(
        pa.array(["🙂 ka “Rotten turnip” lo", "ka rotten lo su turnip ka", None])
    )
    spans = tags_to_spans(words, tagger.marginals(words) > 0.5)
    assert spans.to_pylist() == [[{"start": 6, "end": 19}], [], []]


def test_held_out_accuracy_on_sample_data(spark):
    scores = toxicity_scores(spark, sample_dir("sf0.1")).toPandas()
    assert len(scores) == 10_000 and scores.score.between(0, 1).all()
    labels = read_table(spark, sample_dir("sf0.1"), "labels").toPandas()
    positive_rates = (
        scores[scores.held_out].merge(labels).groupby("toxic").predicted.mean()
    )
    assert positive_rates[1] > 0.85 and positive_rates[0] < 0.01


def test_model_handles_edge_cases_and_near_duplicate_toxic_documents(spark):
    # Synthetic insults. "bystander" appears only in one toxic document and its many near-duplicates.
    rows = [
        (n, f"{generate_text(n)} {('numpty', 'wazzock')[n % 2]} {generate_text(-n)}")
        for n in range(60)
    ]
    rows += [
        (n, f"bystander numpty {generate_text(0, 300)} {n}") for n in range(60, 100)
    ]
    rows += [(n, generate_text(n, 120)) for n in range(100, 400)]
    labels = [(n, int(n < 100)) for n in range(400)]
    labels += [(None, 1), (9001, 0), (9002, None), (9008, 0), (9009, 0), (1, 0)]
    model = fit_toxicity(
        documents(spark, rows + EDGE_CASE_ROWS), create_df(spark, LABELS_SCHEMA, labels)
    )

    test_rows = [
        (1, "vé NUMPTY!"),
        (2, f"bystander {generate_text(2)}"),
        *EDGE_CASE_ROWS,
    ]
    scores = model.score(documents(spark, test_rows)).collect()
    assert [row.doc_id for row in scores] == [doc_id for doc_id, _ in test_rows]
    assert scores[0].score > 0.5 and scores[0].spans == [(3, 9)]
    assert all(row.score < 0.5 and row.spans == [] for row in scores[1:])
    assert [row.score for row in scores[2:5]] == [0, 0, 0]


@pytest.mark.parametrize("rows", [[], [(1, "some text"), (2, None)]])
def test_model_fitted_without_labels_predicts_non_toxic(spark, rows):
    corpus_df = documents(spark, rows)
    scores = (
        fit_toxicity(corpus_df, create_df(spark, LABELS_SCHEMA, []))
        .score(corpus_df)
        .collect()
    )
    assert len(scores) == len(rows) and all(row.score < 0.5 for row in scores)
