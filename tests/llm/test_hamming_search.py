"""Test that multi-index hashing returns the same neighbours as a brute-force search."""

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import read_sample_rows, create_df, with_conflicting_columns
from tests.support import sample_dir, to_sorted_tuples
from wagelens.llm.hamming_search import find_nearest_codes, pack_sign_bits
from wagelens.llm.queries import nearest_embeddings


def brute_force_knn(items, queries, k):
    return sorted(
        (query_id, rank, item_id, distance)
        for query_id, query in set(queries)
        for rank, (distance, item_id) in enumerate(
            sorted(
                ((query ^ code).bit_count(), item_id) for item_id, code in set(items)
            )[:k],
            1,
        )
    )


def create_codes_df(spark, rows, num_bits):
    vectors = [
        (
            row_id,
            (
                None
                if code is None
                else [(code >> bit & 1) - 0.5 for bit in range(num_bits)]
            ),
        )
        for row_id, code in rows
    ]
    vectors_df = create_df(spark, "id long, vector array<double>", vectors)
    return with_conflicting_columns(
        vectors_df.select("id", pack_sign_bits(F.col("vector"), num_bits).alias("code"))
    )


def test_sample_data_matches_brute_force(spark):
    items = [
        (vec_id, sum((value > 0) << bit for bit, value in enumerate(vector)))
        for vec_id, vector in read_sample_rows(
            "sf0.01", "embeddings", "vec_id", "embedding"
        )
    ]
    expected = brute_force_knn(
        items, [item for item in items if item[0] % 100 == 0], 10
    )
    assert to_sorted_tuples(nearest_embeddings(spark, sample_dir("sf0.01"))) == expected


def test_handles_long_codes_with_skewed_buckets_ties_and_nulls(spark, at_scale):
    rng = random.Random(1)
    base_code = rng.getrandbits(80)
    items = [(n, base_code) for n in range(100)]
    items += [(100 + n, base_code ^ rng.getrandbits(14) << 58) for n in range(200)]
    items += [(300 + n, rng.getrandbits(80)) for n in range(20)] + [items[150]]
    queries = [
        items[99],
        items[98],
        items[150],
        items[150],
        (-1, base_code ^ (2**80 - 1) // 255),
    ]
    invalid_rows = [(None, base_code), (999, None)]
    input_dfs = (
        create_codes_df(spark, rows + invalid_rows, 80) for rows in (items, queries)
    )
    result_df = find_nearest_codes(*input_dfs, 80, k=7, segment_bits=20)
    assert to_sorted_tuples(result_df) == brute_force_knn(items, queries, 7)


@pytest.mark.parametrize(
    ("items", "queries"),
    [([(1, 0), (2, 63)], [(5, 63)]), ([], [(5, 63)]), ([(1, 0)], [])],
)
def test_handles_fewer_than_k_items(spark, items, queries):
    result_df = find_nearest_codes(
        create_codes_df(spark, items, 6),
        create_codes_df(spark, queries, 6),
        6,
        segment_bits=2,
    )
    assert to_sorted_tuples(result_df) == brute_force_knn(items, queries, 10)


def test_missing_components_pack_as_zero_bits(spark):
    vectors_df = create_df(
        spark, "v array<float>", zip([[1.0, None, float("nan"), 0.0, 2.0], [], None])
    )
    assert to_sorted_tuples(vectors_df.select(pack_sign_bits(F.col("v"), 8))) == [
        (None,),
        ([0],),
        ([0b10001],),
    ]
