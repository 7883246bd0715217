"""Test that importance resampling favours the target distribution and samples by weight."""

import math

import pytest

from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, create_df
from tests.support import sample_dir, to_sorted_tuples
from wagelens.llm.importance import ImportanceSample
from wagelens.llm.queries import quality_ranking, read_table, sample_by_quality

LABELS_SCHEMA = "doc_id long, label int"


def test_classifies_held_out_documents_correctly(spark):
    docs_df, labels_df = (
        read_table(spark, sample_dir("sf0.01"), n) for n in ("documents", "labels")
    )
    ranking_df = sample_by_quality(docs_df, labels_df.where("doc_id % 3 > 0")).ranking()
    holdout_pdf = ranking_df.join(
        labels_df.where("doc_id % 3 = 0"), "doc_id"
    ).toPandas()
    selection_rates = holdout_pdf.groupby("quality").selected.mean()
    assert selection_rates[1] > 0.97 and selection_rates[0] < 0.1


def test_quality_ranking_ranks_each_document_once(spark):
    ranking_pdf = (
        quality_ranking(spark, sample_dir("sf0.001")).toPandas().sort_values("rank")
    )
    assert list(ranking_pdf["rank"]) == list(range(1, 201))
    assert (
        ranking_pdf.key.is_monotonic_decreasing
        and ranking_pdf.selected.is_monotonic_decreasing
    )
    assert 0.75 < ranking_pdf.selected.mean() < 0.95


def test_small_sample_is_proportional_to_weights(spark):
    rows = [(n, "left" if n % 2 else "right") for n in range(20_000)]
    labels_df = create_df(
        spark, LABELS_SCHEMA, [(n, 1) for n in range(20_000) if n % 2 or n % 6 == 0]
    )
    ranking_pdf = (
        ImportanceSample(documents(spark, rows), labels_df, size=1000)
        .ranking()
        .toPandas()
    )
    weights = (
        ranking_pdf.groupby(ranking_pdf.doc_id % 2).log_weight.first().map(math.exp)
    )
    selected_pdf = ranking_pdf[ranking_pdf.selected]
    assert len(selected_pdf) == 1000 and weights[1] > 1.4 * weights[0]
    assert (selected_pdf.doc_id % 2).mean() == pytest.approx(
        weights[1] / weights.sum(), abs=0.05
    )


def test_handles_edge_cases_and_drops_low_quality_documents(spark, at_scale):
    # Synthetic low-quality text: a single repeated word, or pipe-delimited words.
    low_quality_rows = [(n, f"{generate_text(n, 1)} " * 60) for n in range(1, 60, 2)]
    low_quality_rows += [
        (n, generate_text(n).replace(" ", " | ")) for n in range(0, 60, 2)
    ]
    rows = [
        *low_quality_rows,
        *((n, generate_text(n, 300)) for n in range(60, 600)),
        *EDGE_CASE_ROWS,
    ]
    labels = [(n, int(n >= 60)) for n in range(30, 500)] + [
        (None, 1),
        (9001, None),
        (31, 0),
    ]
    docs_df = documents(spark, rows)
    sample = ImportanceSample(docs_df, create_df(spark, LABELS_SCHEMA, labels))
    ranking_df = sample.ranking()
    assert ranking_df.count() == len(rows)
    assert (
        to_sorted_tuples(ranking_df.where("doc_id IN (9001, 9002, 9003)"), "log_weight")
        == [(0.0,)] * 3
    )
    selected_ids = to_sorted_tuples(sample.documents(), "doc_id")
    assert selected_ids == to_sorted_tuples(ranking_df.where("selected"), "doc_id")
    assert not {(n,) for n in range(60)} & set(selected_ids) and {
        (n,) for n in range(60, 600)
    } <= set(selected_ids)
    assert (
        selected_ids.count((9008,)) == 2
        and sample.documents().columns == docs_df.columns
    )


@pytest.mark.parametrize("rows", [[], [(1, "some text"), (2, None)]])
def test_keeps_all_documents_when_labels_are_empty(spark, rows):
    sample = ImportanceSample(
        documents(spark, rows), create_df(spark, LABELS_SCHEMA, [])
    )
    assert to_sorted_tuples(sample.documents(), "doc_id", "text") == rows
