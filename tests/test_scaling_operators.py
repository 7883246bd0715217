"""Compare the operators that handle data skew with pure Python reference results."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    START_TIME,
    assert_same_rows,
    create_input_df,
    create_raw_df,
    to_sorted_tuples,
)
from wagelens.operators import mentions
from wagelens.operators.components import connected_components
from wagelens.operators.curation import curate
from wagelens.operators.distribution import join_summary
from wagelens.operators.ordering import locate_ranges, with_prefix_sum
from wagelens.operators.quantiles import Distribution
from wagelens.operators.search import Search, run_search_requests, search_postings
from wagelens.operators.substrings import join_contained

pytestmark = pytest.mark.usefixtures("at_scale")


def test_join_summary_spreads_hot_key_across_partitions_without_losing_rows(spark):
    skewed_df = spark.range(3000).selectExpr("id", "if(id < 2000, -1, id) AS key")
    joined_df = join_summary(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "count", spread_by="id"
    )
    actual = to_sorted_tuples(joined_df.select("id", "count", F.spark_partition_id()))
    assert [row[:2] for row in actual] == [
        (i, 2000 if i < 2000 else 1) for i in range(3000)
    ]
    assert (
        len({partition_id for row_id, _, partition_id in actual if row_id < 2000}) > 2
    )


def test_prefix_sum_accumulates_across_partitions(spark):
    rng = random.Random(0)
    rows = [(i, rng.randrange(5)) for i in range(500)]
    unordered_df = spark.createDataFrame(
        rng.sample(rows, len(rows)), "id long, weight long"
    )
    prefix_sums_df = with_prefix_sum(unordered_df, ["id"], F.col("weight"), "before")
    expected = accumulate((weight for _, weight in rows[:-1]), initial=0)
    assert to_sorted_tuples(prefix_sums_df, "id", "before") == list(enumerate(expected))


def test_locate_ranges_matches_brute_force_range_join(spark):
    rng = random.Random(0)
    items = [(rng.choice("ab"), rng.randrange(20), i) for i in range(200)]
    ranges = [
        (rng.choice("abc"), *rng.choices(range(22), k=2), range_id)
        for range_id in range(60)
    ]
    positions_df, bounds_df = locate_ranges(
        spark.createDataFrame(items, "key string, point long, item long"),
        "item",
        spark.createDataFrame(ranges, "key string, start long, stop long, name long"),
        ["name"],
        ["key"],
    )
    sorted_items = [
        item for _, item in to_sorted_tuples(positions_df, "position", "item")
    ]
    actual = {
        (range_id, item)
        for range_id, first, last in to_sorted_tuples(
            bounds_df, "name", "first_position", "last_position"
        )
        for item in sorted_items[first : last + 1]
    }
    assert actual == {
        (range_id, item)
        for key, start, stop, range_id in ranges
        for item_key, point, item in items
        if key == item_key and start <= point < stop
    }


def test_percentiles_match_numpy(spark):
    rng = np.random.default_rng(0)
    groups = {
        "one": [7.0],
        "tied": [1.0] * 40 + [2.0] * 3,
        "narrow": (1e5 + rng.random(300)).tolist(),
        "wide": (rng.standard_cauchy(500) * 1e4).tolist() + [0.0, -0.0, 1e300],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    probabilities = {
        "least": 0.0,
        "p10": 0.1,
        "median": 0.5,
        "p999": 0.999,
        "greatest": 1.0,
    }
    distribution = Distribution(
        spark.createDataFrame(rows, "name string, x double"), ["name"], "x"
    )
    assert_same_rows(
        to_sorted_tuples(distribution.percentiles(probabilities)),
        [
            (
                name,
                len(values),
                *np.quantile(values, list(probabilities.values())).tolist(),
            )
            for name, values in sorted(groups.items())
        ],
    )


def test_substring_join_returns_each_match_exactly_once(spark):
    rng = random.Random(0)
    texts = {"".join(rng.choices("ab.\n😀", k=rng.randrange(30))) for _ in range(150)}
    substrings = {
        text[rng.randrange(5) : rng.randrange(25)] for text in sorted(texts)
    } | {"z"}
    pairs_df = join_contained(
        spark.createDataFrame([(text,) for text in [*texts, None]], "text string"),
        "text",
        spark.createDataFrame(
            [(substring,) for substring in [*substrings, None]], "part string"
        ),
        "part",
    )
    expected = sorted(
        (text, substring)
        for text in texts
        for substring in substrings
        if substring in text
    )
    assert to_sorted_tuples(pairs_df, "text", "part") == expected


def test_substring_join_spreads_empty_substring_on_hot_key_across_partitions(spark):
    texts_df = spark.range(2000).selectExpr("'Reno' AS place", "string(id) AS text")
    substrings_df = spark.createDataFrame([("Reno", "")], "place string, part string")
    pairs_df = join_contained(texts_df, "text", substrings_df, "part", within=["place"])
    partition_sizes = [
        size for _, size in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 1000


def test_connected_components_of_long_path_and_star_graphs(spark):
    path_nodes = random.Random(0).sample(range(200), 200)
    star_edges = [(1500, leaf) for leaf in range(1000, 1100)]
    edges = [
        *zip(path_nodes, path_nodes[1:], strict=False),
        *star_edges,
        *star_edges,
        (2000, 2000),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), "a", "b"
    )
    assert to_sorted_tuples(components_df) == [
        *((node, 0) for node in range(1, 200)),
        *((node, 1000) for node in [*range(1001, 1100), 1500]),
    ]


def test_frequent_skill_sets_count_duplicate_descriptions_across_chunks(
    spark, monkeypatch
):
    monkeypatch.setattr(mentions, "_COPIES_PER_PIECE", 3)
    texts = ["a b c"] * 7 + ["a b"] * 3 + ["c d"] * 4 + ["none"] * 6
    curated_df = curate(create_raw_df(spark, ({"description": text} for text in texts)))
    skills_df = create_input_df(
        spark, "skill_terms", [{"skill": name, "phrase": name} for name in "abcd"]
    )
    assert to_sorted_tuples(
        mentions.frequent_skill_sets(curated_df, skills_df), "skills", "postings"
    ) == [
        ("a|b", 10),
        ("a|b|c", 7),
        ("a|c", 7),
        ("b|c", 7),
    ]


def test_identical_search_requests_each_return_full_results(spark):
    dates = [f"2024-02-{day}" for day in range(20, 30)]
    raw_df = create_raw_df(spark, ({"date_posted": date} for date in dates * 60))
    rows = [
        {"request_id": i, "requested_at": START_TIME, "results_wanted": 300}
        for i in range(50)
    ]
    hits_df = run_search_requests(
        create_input_df(spark, "search_requests", rows), raw_df
    )
    single_search_df = search_postings(
        raw_df, START_TIME.date(), Search(results_wanted=300)
    )
    expected = to_sorted_tuples(single_search_df, "site_rank", "posting_id")
    assert len(expected) == 300
    assert to_sorted_tuples(hits_df, "request_id", "site_rank", "posting_id") == [
        (request_id, *hit) for request_id in range(50) for hit in expected
    ]
