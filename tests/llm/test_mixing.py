"""Test source mixing: per-source targets, integer copy counts and Pareto sampling."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_ROWS,
    read_sample_rows,
    create_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import sample_dir, to_sorted_tuples
from wagelens.llm.documents import deterministic_uniform
from wagelens.llm.mixing import Mixture
from wagelens.llm.queries import mix_sources, source_mix


def create_corpus_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, "doc_id long, text string, source string", rows)
    )


def compute_redistributed_targets(source_sizes):
    sorted_sources = sorted(
        source_sizes, key=lambda source: (source is None, source or "")
    )
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        words_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(capped_targets.values())
        ) / sum(weights.values())
        sources_over_cap = [
            source
            for source in weights
            if words_per_weight * weights[source] > 2 * source_sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: words_per_weight * weight for source, weight in weights.items()
            }
        for source in sources_over_cap:
            capped_targets[source] = 2 * source_sizes[source]
            del weights[source]


def assert_meets_targets(allocation, rows):
    source_sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(split_words(text)))
    targets = compute_redistributed_targets(source_sizes)
    expected_sizes = Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    assert Counter((row.doc_id, row.size) for row in allocation) == expected_sizes
    for row in allocation:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 2
        assert abs(row.copies - row.expected_copies) < 1
        sampled_sizes[row.source] += row.taken
    for source, target in targets.items():
        assert abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2


def test_sample_data_meets_source_targets(spark):
    rows = read_sample_rows("sf0.01", "documents", "doc_id", "text", "source")
    assert_meets_targets(source_mix(spark, sample_dir("sf0.01")).collect(), rows)


def test_output_matches_allocation_for_edge_case_rows(spark, at_scale):
    sources = [None, "", "Z", "a", "\uffff", "🙂"]
    rows = [
        (doc_id, text, sources[n % 2])
        for n, (doc_id, text) in enumerate(EDGE_CASE_ROWS)
    ]
    rows += [
        (n, "w " * (n % 23), sources[n % 6] if n % 3 else "hot") for n in range(400)
    ]
    rows += [(500, None, "silent"), *[(501, "same row", "a")] * 3]
    docs_df = create_corpus_df(spark, rows)
    mixture = mix_sources(docs_df)
    allocation = mixture.allotment().collect()
    assert_meets_targets(allocation, rows)
    mixed_df = mixture.documents()
    assert mixed_df.columns == docs_df.columns
    expected_counts = Counter(
        row.doc_id for row in allocation for _ in range(row.copies)
    )
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_counts


def test_samples_lowest_odds_ratios_per_stratum_regardless_of_partitioning(spark):
    docs_df = create_corpus_df(
        spark, [(n, "w " * (16 + n % 48), "only") for n in range(3000)]
    )
    allocation_df = Mixture(
        docs_df.repartition(5), F.lit(1), total_share=1.4
    ).allotment()
    draws_df = docs_df.select(
        "doc_id", deterministic_uniform("mixing", 0).alias("draw")
    )
    pdf = allocation_df.join(draws_df, "doc_id").toPandas()
    inclusion_prob = pdf.expected_copies - 1
    assert np.allclose(inclusion_prob / pdf["size"], inclusion_prob[0] / pdf["size"][0])
    assert (pdf.expected_copies * pdf["size"]).sum() == pytest.approx(pdf.target[0])
    assert pdf.taken.sum() == pytest.approx(pdf.target[0], rel=0.005)
    odds_ratio = pdf.draw / (1 - pdf.draw) / (inclusion_prob / (1 - inclusion_prob))
    for stratum in (pdf["size"] < 32, pdf["size"] >= 32):
        is_sampled = pdf.copies[stratum] == 2
        assert (
            odds_ratio[stratum][is_sampled].max()
            < odds_ratio[stratum][~is_sampled].min()
        )
        assert abs(is_sampled.sum() - inclusion_prob[stratum].sum()) < 2


def test_excludes_null_weight_source_and_caps_others_at_max_copies(spark):
    docs_df = create_corpus_df(spark, [(1, "a b", "wanted"), (2, "c d e", "unwanted")])
    mixture = Mixture(docs_df, F.when(F.col("source") == "wanted", 1), 10, max_copies=3)
    assert to_sorted_tuples(mixture.allotment(), "doc_id", "taken", "target") == [
        (1, 6, 6.0),
        (2, 0, 0.0),
    ]


def test_handles_empty_input(spark):
    assert mix_sources(create_corpus_df(spark, [])).allotment().isEmpty()
