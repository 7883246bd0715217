"""Compare iterative statistics with pure Python references, and sketches with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from tests.support import (
    assert_same_rows,
    posting_with_salary,
    create_raw_df,
    run_duckdb_sql,
    sample_dir,
    to_sorted_tuples,
)
from wagelens.operators.curation import curate
from wagelens.operators.pay_factors import baseline_errors, factor_strength
from wagelens.operators.salary_bands import trimmed_means
from wagelens.queries import companies, market, salaries
from wagelens.queries.inputs import curated_postings, raw_postings
from wagelens.schema import SALARY


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request, odd_dir, empty_dir) -> str:
    if request.param == "odd":
        request.getfixturevalue("at_scale")
    return {"sample": sample_dir("sf0.1"), "odd": odd_dir, "empty": empty_dir}[
        request.param
    ]


def _group_salaries_by(spark, data_dir, *group_cols) -> dict[tuple, list[float]]:
    groups = defaultdict(list)
    for *key, salary in to_sorted_tuples(
        curated_postings(spark, data_dir).select(*group_cols, SALARY)
    ):
        groups[tuple(key)].append(salary)
    return groups


def test_trimmed_means_match_reference_sigma_clipping(spark, data_dir):
    expected = []
    for (category,), amounts in sorted(
        _group_salaries_by(spark, data_dir, "title_category").items()
    ):
        retained, iterations = [Fraction(amount) for amount in amounts], 0
        while iterations < 10:
            mean = sum(retained) / len(retained)
            variance = sum((amount - mean) ** 2 for amount in retained) / len(retained)
            inliers = [
                amount for amount in retained if (amount - mean) ** 2 <= 9 * variance
            ]
            if len(inliers) == len(retained):
                break
            retained, iterations = inliers, iterations + 1
        expected.append(
            (
                category,
                len(amounts),
                len(retained),
                float(sum(retained) / len(retained)),
                iterations,
            )
        )
    assert_same_rows(
        to_sorted_tuples(salaries.trimmed_category_salary(spark, data_dir)), expected
    )


def test_salary_at_exactly_three_standard_deviations_is_not_trimmed(spark):
    raw_df = create_raw_df(
        spark, [*[posting_with_salary(50_000.1)] * 9, posting_with_salary(170_000.7)]
    )
    assert to_sorted_tuples(
        trimmed_means(curate(raw_df)), "kept_postings", "trim_rounds"
    ) == [(10, 0)]


def test_constant_salaries_are_not_trimmed_and_have_null_explained_variance(spark):
    curated_df = curate(
        create_raw_df(
            spark, [posting_with_salary(33.33, company=name) for name in "aabbbcc"]
        )
    )
    assert to_sorted_tuples(
        trimmed_means(curated_df), "kept_postings", "trim_rounds"
    ) == [(7, 0)]
    assert set(to_sorted_tuples(factor_strength(curated_df), "explained_share")) == {
        (None,)
    }


def test_baseline_errors_are_null_for_single_posting(spark):
    errors_df = baseline_errors(curate(create_raw_df(spark, [{}])))
    assert (
        to_sorted_tuples(errors_df, "postings", "rmse", "mae") == [(1, None, None)] * 4
    )


def test_adjusted_pay_effects_match_reference_backfitting(spark, data_dir):
    factors = ["title_category", "is_senior", "location", "company"]
    positive_salary_df = (
        curated_postings(spark, data_dir)
        .filter(f"{SALARY} > 0")
        .select(*factors, SALARY)
    )
    rows = [
        (list(zip(factors, map(str, levels), strict=True)), math.log(salary))
        for *levels, salary in to_sorted_tuples(positive_salary_df)
    ]
    mean = sum(log_salary for _, log_salary in rows) / max(len(rows), 1)
    counts = Counter(level for levels, _ in rows for level in levels)
    effects = defaultdict(float)
    for factor_index in list(range(len(factors))) * 10:
        residual_sums = defaultdict(float)
        for levels, log_salary in rows:
            other_effects = sum(
                effects[level] for level in levels if level != levels[factor_index]
            )
            residual_sums[levels[factor_index]] += log_salary - mean - other_effects
        effects.update(
            {
                level: total / (counts[level] + 5)
                for level, total in residual_sums.items()
            }
        )

    expected = sorted(
        (*level, counts[level], math.exp(effects[level])) for level in counts
    )
    assert_same_rows(
        to_sorted_tuples(salaries.adjusted_pay_effects(spark, data_dir)), expected
    )


def test_approx_market_size_is_within_five_percent(spark, data_dir):
    exact_counts = run_duckdb_sql(
        """
        SELECT board, month, count(*), count(DISTINCT job_url), count(DISTINCT company)
        FROM (
            SELECT
                *,
                coalesce(site, 'unknown') AS board,
                date_trunc('month', loaded_at)::DATE AS month
            FROM raw_postings
        )
        GROUP BY CUBE (board, month)
        HAVING count(*) > 0
        """,
        data_dir,
    )
    estimates = to_sorted_tuples(market.approx_market_size(spark, data_dir))
    for estimate, expected in zip(
        estimates, to_sorted_tuples(exact_counts), strict=True
    ):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_approx_quantiles_are_observed_salaries_within_one_percent_rank_error(
    spark, data_dir
):
    groups = _group_salaries_by(spark, data_dir, "location", "title_category")
    estimates = to_sorted_tuples(salaries.approx_salary_quantiles(spark, data_dir))
    assert len(estimates) == len(groups)
    for location, category, size, *quantiles in estimates:
        amounts = groups[location, category]
        assert size == len(amounts) and quantiles == sorted(quantiles)
        for probability, value in zip((0.1, 0.5, 0.9), quantiles, strict=True):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            assert min_rank <= max_rank
            assert (
                min_rank - 0.01 * size - 1
                <= probability * size
                <= max_rank + 0.01 * size + 1
            )


def test_approx_top_hirers_finds_all_heavy_hitters_within_error_bound(spark, data_dir):
    companies_df = raw_postings(spark, data_dir).select("company").dropna()
    exact_counts = Counter(name for (name,) in to_sorted_tuples(companies_df))
    estimates = dict(to_sorted_tuples(companies.approx_top_hirers(spark, data_dir)))
    total = exact_counts.total()
    assert {
        name for name, count in exact_counts.items() if count >= 0.005 * total
    } <= estimates.keys()
    for name, estimate in estimates.items():
        assert exact_counts[name] >= 0.004 * total
        assert abs(estimate - exact_counts[name]) <= 0.001 * total
