"""Tests for salary models: parity with brute force on small inputs, and held-out accuracy."""

import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import Tokenizer

from tests import brute_force
from tests.support import (
    assert_same_rows,
    posting_with_salary,
    create_raw_df,
    to_sorted_tuples,
)
from wagelens.functions.text import tokens
from wagelens.ml.term_weights import term_weights
from wagelens.ml.training import TrainingSet
from wagelens.ml.trees import BoostedTrees, RandomForest, term_importance
from wagelens.operators.curation import curate
from wagelens.queries.inputs import curated_postings


def _generate_salary_data(size: int = 400) -> tuple[list[str], np.ndarray]:
    """Generate descriptions, with duplicates and edge cases, and salaries based on their terms."""
    rng = random.Random(0)
    true_weights = {f"w{i}": rng.gauss(0, 15_000) for i in range(24)}
    text_pool = [
        " ".join(rng.choices(list(true_weights), k=6)) for _ in range(size // 2)
    ]
    text_pool += ["", " \n", "W1  w1"]
    texts = rng.choices(text_pool, k=size - 3) + text_pool[-3:]
    base_salaries = [
        2e5 + sum(true_weights.get(word, 0) for word in set(text.lower().split()))
        for text in texts
    ]
    return texts, np.array([salary + rng.gauss(0, 3_000) for salary in base_salaries])


TEXTS, SALARIES = _generate_salary_data()


@pytest.fixture(scope="module")
def curated(spark):
    rows = (
        posting_with_salary(salary, description=text)
        for text, salary in zip(TEXTS, SALARIES, strict=True)
    )
    return curate(create_raw_df(spark, rows))


def collect_predictions(model: PipelineModel, postings_df) -> np.ndarray:
    return np.array(
        to_sorted_tuples(
            model.transform(postings_df).select("posting_id", "prediction")
        )
    )[:, 1]


def root_mean_square(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def test_tokens_match_mllib_tokenizer(spark):
    texts = ["", " ", " A  b,\nC  ", "\x0b\x0ca\r\n", "a\xa0b\xa0", "ÉΣ İ", "\x1ca\x85"]
    df = spark.createDataFrame(enumerate(texts), "id long, description string")
    tokenized_df = Tokenizer(inputCol="description", outputCol="words").transform(df)
    for row_id, actual_tokens, mllib_tokens in to_sorted_tuples(
        tokenized_df.select("id", tokens(), "words")
    ):
        assert actual_tokens == mllib_tokens == brute_force.split_words(texts[row_id])


def test_capped_vocabulary_keeps_only_most_frequent_terms(spark):
    texts = ["c c c", "b a", "b a", "z"]
    curated_df = curate(create_raw_df(spark, ({"description": text} for text in texts)))
    training_set = TrainingSet.of(curated_df, max_terms=2)
    assert to_sorted_tuples(training_set.terms) == [("a", 1, 2, 2), ("c", 0, 3, 1)]
    encoded = to_sorted_tuples(
        training_set.encode(curated_df), "posting_id", "term_indexes"
    )
    assert encoded == [(0, [0]), (1, [1]), (2, [1]), (3, [])]


def test_boosted_trees_match_brute_force(curated, at_scale):
    presence = brute_force.presence_matrix(TEXTS)
    expected = np.full(len(TEXTS), SALARIES.mean())
    for _ in range(3):
        expected += 0.5 * brute_force.fit_predict_tree(
            presence, SALARIES - expected, depth=3
        )
    model = TrainingSet.of(curated).model(BoostedTrees(trees=3, depth=3, step_size=0.5))
    assert collect_predictions(model, curated) == pytest.approx(expected, rel=1e-6)


def test_random_forest_importance_identifies_predictive_term(spark):
    rows = [posting_with_salary(9e4, description=f"rust {text}") for text in TEXTS[:50]]
    rows += [posting_with_salary(5e4, description=text) for text in TEXTS[-50:]]
    training_set = TrainingSet.of(curate(create_raw_df(spark, rows)))
    assert_same_rows(
        to_sorted_tuples(term_importance(training_set, RandomForest(term_share=1))),
        [("rust", 50, 20, 1.0)],
    )
    importances = dict(
        to_sorted_tuples(
            term_importance(training_set, RandomForest()), "term", "importance"
        )
    )
    assert (
        len(importances) > 1
        and importances["rust"] > 0.5
        and sum(importances.values()) == pytest.approx(1)
    )
    assert term_importance(
        TrainingSet.of(curate(create_raw_df(spark, []))), RandomForest()
    ).isEmpty()


@pytest.mark.parametrize("terms_per_fit", [100, 12])
def test_term_weights_minimize_ridge_objective(curated, terms_per_fit):
    terms, posting_counts, weights, intercepts = zip(
        *to_sorted_tuples(term_weights(curated, terms_per_fit=terms_per_fit)),
        strict=True,
    )
    presence = brute_force.presence_matrix(TEXTS, terms)

    def ridge_loss(weights: np.ndarray, intercept: float) -> float:
        return (
            np.mean((presence @ weights + intercept - SALARIES) ** 2)
            + 0.01 * weights @ weights
        )

    assert len(terms) == 24 and list(posting_counts) == presence.sum(0).tolist()
    min_loss = ridge_loss(*brute_force.fit_ridge(presence, SALARIES, 0.01))
    assert ridge_loss(np.array(weights), intercepts[0]) == pytest.approx(
        min_loss, rel=1e-4
    )
