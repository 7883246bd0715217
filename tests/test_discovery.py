"""Tests for market segmentation, title normalization, remote inference and resume matching."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import create_input_df, create_raw_df, sample_dir, to_sorted_tuples
from wagelens.functions.titles import title_category
from wagelens.ml.matching import match_by_embedding
from wagelens.ml.nearest import find_nearest_neighbours
from wagelens.ml.segments import segment_market
from wagelens.ml.titles import canonical_titles
from wagelens.operators.curation import curate
from wagelens.queries import discovery
from wagelens.queries.catalog import discover_queries
from wagelens.queries.inputs import curated_postings
from wagelens.schema import SALARY
from wagelens.sources.tables import read_table

WORDS_BY_OCCUPATION = {
    "baker": ["dough", "oven", "flour", "bread", "knead", "yeast"],
    "pilot": ["cockpit", "runway", "fly", "wing", "radar", "cabin"],
    "tax clerk": ["ledger", "audit", "refund", "invoice", "filing", "levy"],
}


def test_nearest_neighbours_match_brute_force(spark, at_scale):
    rng = np.random.default_rng(0)
    queries, candidates = (
        rng.integers(-1, 3, (size, 4)).astype(float) for size in (12, 300)
    )
    queries[0] = candidates[0] = 0

    def to_sparse_df(matrix):
        rows = [
            (row_id, np.flatnonzero(row).tolist(), row[row != 0].tolist())
            for row_id, row in enumerate(matrix)
        ]
        return spark.createDataFrame(
            rows, "id long, axes array<long>, values array<double>"
        )

    norm_products = np.outer(
        *(np.linalg.norm(matrix, axis=1) for matrix in (queries, candidates))
    )
    similarities = (queries @ candidates.T / np.maximum(norm_products, 1)).round(9)
    expected = [
        (query, rank, candidate)
        for query, row in enumerate(similarities)
        for rank, candidate in enumerate(np.argsort(-row, kind="stable")[:5], start=1)
        if row[candidate] > 0
    ]
    neighbours_df = find_nearest_neighbours(
        to_sparse_df(queries), to_sparse_df(candidates), 5, queries_per_block=5
    )
    assert (
        to_sorted_tuples(neighbours_df, "query_id", "match_rank", "candidate_id")
        == expected
    )


def test_embeddings_match_resumes_to_postings_of_same_occupation(spark):
    rng = random.Random(0)
    occupations = list(WORDS_BY_OCCUPATION)
    texts = [
        " ".join(rng.choices([*WORDS_BY_OCCUPATION[o], "we", "hire"], k=30))
        for o in occupations * 100
    ]
    curated_df = curate(
        create_raw_df(spark, ({"description": text} for text in [*texts, "", " "]))
    )
    resume_texts = [
        "Dough and OVEN",
        "runway radar",
        "ledger audit",
        "nothing known",
        "",
        None,
    ]
    rows = [
        {"resume_id": i, "resume_text": text} for i, text in enumerate(resume_texts)
    ]
    resumes_df = create_input_df(spark, "resumes", rows)
    matches = to_sorted_tuples(
        match_by_embedding(curated_df, resumes_df), "resume_id", "posting_id"
    )
    assert len(matches) == 30
    assert all(posting_id % 3 == resume_id for resume_id, posting_id in matches)


def test_canonical_titles_match_on_title_then_fall_back_to_description(spark):
    def make_posting(title: str | None, occupation: str, company: str = "Acme") -> dict:
        return {
            "title": title,
            "company": company,
            "description": " ".join(WORDS_BY_OCCUPATION[occupation]),
        }

    cases = [
        (make_posting("Sr. BAKER II, Night Shift", "baker"), "baker", "title"),
        (
            make_posting("Intern – Tax  Clerk (updated)", "tax clerk"),
            "tax clerk",
            "title",
        ),
        (make_posting("Cargo Pilot", "baker"), "pilot", "title"),
        (make_posting("Autopilot Whisperer", "baker"), "baker", "description"),
        (make_posting(None, "tax clerk"), "tax clerk", "description"),
    ]
    common_title_rows = [
        make_posting(occupation.title(), occupation, company)
        for occupation in WORDS_BY_OCCUPATION
        for company in "ABC"
    ]
    single_company_rows = [make_posting("Sky Captain", "pilot")] * 20
    raw_df = create_raw_df(
        spark, [*(row for row, *_ in cases), *common_title_rows, *single_company_rows]
    )
    actual = to_sorted_tuples(
        canonical_titles(curate(raw_df)), "posting_id", "canonical_title", "matched_by"
    )
    assert [row[1:] for row in actual[:5]] == [case[1:] for case in cases]
    assert {row[1:] for row in actual[-20:]} == {("pilot", "description")}


def test_canonical_titles_stay_distinct_at_high_cardinality(spark, at_scale):
    occupations = [f"trade{i:03}" for i in range(600)]
    rows = [
        {"title": title, "company": company, "description": f"we do {occupation}-work"}
        for occupation in occupations
        for title, company in [
            (occupation, "A"),
            (occupation, "B"),
            (occupation, "C"),
            (None, "D"),
        ]
    ]
    titles_df = canonical_titles(curate(create_raw_df(spark, rows)))
    assert to_sorted_tuples(
        titles_df, "posting_id", "canonical_title", "title_postings"
    ) == [(i, occupations[i // 4], 4) for i in range(len(rows))]


def test_canonical_titles_match_on_terms_shared_by_many_titles(spark, at_scale):
    job_titles = [
        f"field{field:02} role{role:02}" for field in range(25) for role in range(24)
    ]
    rows = [
        {"title": title, "company": company, "description": f"we need {job_title}"}
        for job_title in job_titles
        for title, company in [
            (job_title, "A"),
            (job_title, "B"),
            (job_title, "C"),
            (None, "D"),
        ]
    ]
    titles_df = canonical_titles(curate(create_raw_df(spark, rows)))
    assert to_sorted_tuples(titles_df, "posting_id", "canonical_title") == [
        (i, job_titles[i // 4]) for i in range(len(rows))
    ]


def test_embedding_matching_is_at_least_as_accurate_as_term_matching(spark):
    data_dir = sample_dir("sf0.01")
    role_col = title_category(F.substring_index("resume_text", " with ", 1)).alias(
        "role"
    )
    roles_df = read_table(spark, data_dir, "resumes").select("resume_id", role_col)

    def compute_role_match_rate(query) -> float:
        matches_df = query(spark, data_dir).join(roles_df, "resume_id")
        joined_df = matches_df.join(curated_postings(spark, data_dir), "posting_id")
        return joined_df.selectExpr("avg(int(role = title_category))").first()[0]

    embedding_match_rate = compute_role_match_rate(
        discovery.resume_matches_by_embedding
    )
    assert embedding_match_rate >= compute_role_match_rate(discovery.resume_matches)


def test_remote_classifier_has_high_auc_on_held_out_postings(spark):
    scored_pdf = (
        discovery.infer_remote_flag(spark, sample_dir("sf0.01")).toArrow().to_pandas()
    )
    assert scored_pdf["remote_probability"].between(0, 1).all()
    assert (scored_pdf["is_test"].isna() == scored_pdf["is_remote"].isna()).all()
    labeled_pdf = scored_pdf.dropna().astype({"is_test": bool, "is_remote": bool})
    assert 0.15 < labeled_pdf["is_test"].mean() < 0.25
    held_out_pdf = labeled_pdf[labeled_pdf["is_test"]]
    scores = held_out_pdf["remote_probability"].to_numpy()
    positive_scores = scores[held_out_pdf["is_remote"]]
    negative_scores = scores[~held_out_pdf["is_remote"]]
    assert np.greater.outer(positive_scores, negative_scores).mean() > 0.85


def test_postings_are_assigned_to_nearest_segment_centroid(spark):
    data_dir = sample_dir("sf0.01")
    curated_df = curated_postings(spark, data_dir)
    segmented_df = discovery.market_segments(spark, data_dir).join(
        curated_df, "posting_id"
    )
    postings_pdf = segmented_df.toArrow().to_pandas()
    presence = brute_force.presence_matrix(postings_pdf["description"])
    vectors = presence * np.log((len(presence) + 1) / (presence.sum(0) + 1))
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)

    segments = np.unique(postings_pdf["segment"])
    centroids = np.array(
        [vectors[postings_pdf["segment"] == segment].mean(0) for segment in segments]
    )
    nearest_segments = segments[
        ((centroids**2).sum(1) - 2 * vectors @ centroids.T).argmin(1)
    ]
    assert (
        len(segments) >= 8
        and (nearest_segments == postings_pdf["segment"]).mean() >= 0.95
    )
    salaries_by_segment = postings_pdf.groupby("segment")[SALARY]
    assert (
        salaries_by_segment.transform("size") == postings_pdf["segment_postings"]
    ).all()
    assert np.allclose(
        salaries_by_segment.transform("mean"), postings_pdf["segment_salary"]
    )


def test_identical_postings_form_one_segment(spark):
    segmented_df = segment_market(curate(create_raw_df(spark, [{}] * 3)))
    assert to_sorted_tuples(segmented_df) == [(i, 0, 3, 120_000) for i in range(3)]


@pytest.mark.parametrize("query", discover_queries(discovery).values())
def test_queries_handle_edge_case_and_empty_tables(spark, query, odd_dir, empty_dir):
    assert not query(spark, odd_dir).isEmpty()
    assert query(spark, empty_dir).isEmpty()
