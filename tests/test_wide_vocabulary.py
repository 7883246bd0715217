"""Test that no query collects a wide model to the driver per iteration, using synthetic data."""

import numpy as np
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.regression import LinearRegression

from tests.support import (
    at,
    posting_with_salary,
    postings,
    to_sorted_tuples,
    write_data_dir,
)
from wagelens.plans.curating import rebuild_curated
from wagelens.plans.end_to_end import train_models
from wagelens.queries import discovery, streams
from wagelens.queries.inputs import raw_postings
from wagelens.schema import SALARY

SALARY_BY_OCCUPATION = {"baker": 50_000, "pilot": 90_000}
OCCUPATIONS = [*SALARY_BY_OCCUPATION] * 100


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory):
    """Write postings that each have 150 terms shared by their occupation and 150 unique terms.

    The last posting is duplicated with a null ``min_amount``, so the copy has no salary.
    """
    rows = []
    for i, occupation in enumerate(OCCUPATIONS):
        terms = [f"{prefix}-{n}" for prefix in (occupation, i) for n in range(150)]
        rows.append(
            posting_with_salary(
                SALARY_BY_OCCUPATION[occupation],
                description=" ".join(terms),
                loaded_at=at(i / 3),
            )
        )
    rows.append(rows[-1] | {"min_amount": None})
    return write_data_dir(tmp_path_factory.mktemp("wide"), raw_postings=postings(rows))


@pytest.fixture(autouse=True)
def no_collected_passes(spark, monkeypatch):
    """Fail on training paths that collect per-term sums to the driver in every iteration."""
    original_fit = KMeans._fit
    dataframe_cls = type(spark.range(0))
    original_to_arrow = dataframe_cls.toArrow

    def fit_init_only(kmeans, points_df):
        assert kmeans.getMaxIter() == 0
        return original_fit(kmeans, points_df)

    def to_arrow_with_size_check(df):
        table = original_to_arrow(df)
        assert len(table) <= len(OCCUPATIONS) + 1
        return table

    monkeypatch.setattr(LinearRegression, "fit", None)
    monkeypatch.setattr(KMeans, "_fit", fit_init_only)
    monkeypatch.setattr(dataframe_cls, "toArrow", to_arrow_with_size_check)


def assert_predictions_near_salary(scored_df, rel_tolerance=0.02):
    predicted, actual = np.array(to_sorted_tuples(scored_df, "prediction", SALARY)).T
    assert len(actual) == len(OCCUPATIONS) and predicted == pytest.approx(
        actual, rel=rel_tolerance
    )


def test_each_segment_contains_one_occupation(spark, wide_dir):
    assignments = to_sorted_tuples(
        discovery.market_segments(spark, wide_dir), "posting_id", "segment"
    )
    segment_occupations = {
        (segment, OCCUPATIONS[posting_id]) for posting_id, segment in assignments
    }
    assert (
        len(assignments) == len(OCCUPATIONS)
        and len(segment_occupations) == len(dict(segment_occupations)) == 12
    )


def test_trains_models_on_stored_curated_table(spark, wide_dir, tmp_path):
    rebuild_curated(raw_postings(spark, wide_dir), str(tmp_path / "curated"))
    summary_df = train_models(
        spark, str(tmp_path / "curated"), str(tmp_path / "output")
    )
    assert to_sorted_tuples(summary_df, "label", "amount") == [
        ("forest", len(OCCUPATIONS)),
        ("linear", len(OCCUPATIONS)),
    ]
    # Without regularization, a posting's unique terms absorb a third of its deviation from the mean.
    rmse_by_model = dict(to_sorted_tuples(summary_df, "label", "rmse"))
    assert rmse_by_model["forest"] < 1_000 and rmse_by_model["linear"] == pytest.approx(
        20_000 / 3, rel=0.05
    )


def test_stream_scoring_predicts_occupation_salary(spark, wide_dir):
    scored_rows = to_sorted_tuples(
        streams.stream_score_postings(spark, wide_dir), "posting_id", "prediction"
    )
    expected = [
        SALARY_BY_OCCUPATION[occupation] for occupation in [*OCCUPATIONS, "pilot"]
    ]
    assert [prediction for _, prediction in scored_rows] == pytest.approx(
        expected, rel=0.02
    )
