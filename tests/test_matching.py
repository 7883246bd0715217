"""Check that resume matching stays exact with a low common-term limit. All data is synthetic."""

import random

import pytest

from tests.support import assert_matches_sql, postings, write_data_dir
from wagelens.queries import discovery
from wagelens.queries.sql import load_statement


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rng = random.Random(0)
    vocabulary = ["sql", "é" * 80, *(f"w{i}" for i in range(40)), "rust"]
    texts = [" ".join(rng.choices(vocabulary, k=12)) for _ in range(70)] + [
        "",
        " ",
        None,
    ]
    return write_data_dir(
        tmp_path_factory.mktemp("matching"),
        raw_postings=postings(
            {"description": text} for text in texts[5:] + texts[5:10]
        ),
        resumes=[
            {"resume_id": i, "resume_text": text}
            for i, text in enumerate([*texts[:6], "unknown", "W1 w1 unknown", "", None])
        ],
        skill_terms=[{"skill": word, "phrase": word} for word in ("sql", "rust", "w7")],
    )


@pytest.mark.parametrize("common_terms", [0, 10])
def test_resume_matches_are_independent_of_common_term_limit(
    spark, data_dir, at_scale, monkeypatch, common_terms
):
    monkeypatch.setattr("wagelens.ml.matching._COMMON_TERMS", common_terms)
    matches_df = discovery.resume_matches(spark, data_dir)
    assert_matches_sql(matches_df, load_statement("resume_matches"), data_dir)


def test_skill_gaps_match_sql_with_low_common_term_limit(
    spark, data_dir, at_scale, monkeypatch
):
    monkeypatch.setattr("wagelens.ml.matching._COMMON_TERMS", 10)
    gaps_df = discovery.resume_skill_gaps(spark, data_dir)
    assert_matches_sql(gaps_df, load_statement("resume_skill_gaps"), data_dir)
