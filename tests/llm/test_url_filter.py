"""Tests that URL filtering with an exact Bloom filter cascade matches brute-force rule checks."""

import random
import re

from pyspark.sql import functions as F

from tests.llm.support import (
    sort_nulls_first,
    read_sample_rows,
    create_df,
    with_conflicting_columns,
)
from tests.support import sample_dir, to_sorted_tuples
from wagelens.llm.bloom_cascade import build_cascade
from wagelens.llm.queries import URL_RULES, url_verdicts
from wagelens.llm.url_filter import classify_urls, create_rules_df

RULES_SCHEMA = "verdict string, host string, path string"

# Synthetic URLs.
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://example.com",
    "http://example.com?x=/en/",
    "HTTP://WWW.Example.COM/en/x#/fr/",
    "http://a.www.example.com/en/",
    "http://notexample.com/en/",
    "http://example.com/EN/",
    "http://example.com:80/en/",
    "http://É.net/es/\n?u=http://x.com/",
    "x://net/fr/",
    "http://" + "a." * 20_000 + "net/fr/" + "b" * 50_000,
]


def brute_force_verdicts(pages, rules):
    for page_id, url in pages:
        url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
        host, path = (
            (url_match[1].encode().lower().decode(), url_match[2])
            if url_match
            else ("", "")
        )
        matching_rules = [
            (len(domain + prefix), verdict, domain + prefix)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        _, verdict, rule = max(matching_rules, default=(0, "allow", None))
        yield page_id, host, path, rule, verdict


def create_pages_df(spark, pages):
    return with_conflicting_columns(create_df(spark, "page_id long, url string", pages))


def test_classifies_sample_without_joins_shuffles_or_python_udfs(spark):
    verdicts_df = url_verdicts(spark, sample_dir("sf0.1"))
    pages = read_sample_rows("sf0.1", "pages", "page_id", "url")
    assert to_sorted_tuples(verdicts_df) == sort_nulls_first(
        brute_force_verdicts(pages, URL_RULES)
    )
    plan = verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Join|Exchange|Python|Arrow|html", plan)


def test_edge_case_urls_match_brute_force(spark):
    pages = [
        *enumerate(EDGE_CASE_URLS),
        (None, EDGE_CASE_URLS[7]),
        (7, EDGE_CASE_URLS[7]),
    ]
    verdicts_df = classify_urls(
        create_pages_df(spark, pages), create_rules_df(spark, URL_RULES)
    )
    assert to_sorted_tuples(verdicts_df) == sort_nulls_first(
        brute_force_verdicts(pages, URL_RULES)
    )


def test_large_conflicting_rule_set_matches_brute_force_across_passes(spark):
    rng = random.Random(0)

    def random_host():
        return ".".join(rng.choices("abcdefghijkl", k=rng.randint(2, 4)))

    def random_path():
        return "".join(
            f"/{segment}" for segment in rng.choices("wxyz", k=rng.randint(0, 3))
        )

    rules = [
        (rng.choice(["allow", "block"]), random_host(), random_path())
        for _ in range(1500)
    ]
    invalid_rules = [
        (None, "a", ""),
        ("block", None, "/"),
        ("block", "", ""),
        ("block", "a.", "b"),
    ]
    pages = [(n, f"http://{random_host()}{random_path()}") for n in range(3000)]
    rules_df = create_df(spark, RULES_SCHEMA, rules + invalid_rules)
    verdicts_df = classify_urls(
        create_pages_df(spark, pages), rules_df, rules_per_pass=700
    )
    assert to_sorted_tuples(verdicts_df) == sort_nulls_first(
        brute_force_verdicts(pages, rules)
    )


def test_multi_level_cascade_is_exact_on_key_universe(spark):
    universe_df = spark.range(50_000).select(F.col("id").alias("key"))
    cascade = build_cascade(
        universe_df.filter("key % 10 = 3"), universe_df, error_rate=1 / 8
    )
    assert len(cascade.levels) > 3
    assert universe_df.filter(
        cascade.contains(F.col("key")) != (F.col("key") % 10 == 3)
    ).isEmpty()
    assert sum(level.bits for level in cascade.levels) < 16 * 5000


def test_handles_empty_pages_or_rules(spark):
    assert classify_urls(
        create_pages_df(spark, []), create_rules_df(spark, URL_RULES)
    ).isEmpty()
    pages_df = create_pages_df(spark, [(1, "http://a.com/")])
    verdicts_df = classify_urls(
        pages_df, create_df(spark, RULES_SCHEMA, []), unlisted="block"
    )
    assert to_sorted_tuples(verdicts_df) == [(1, "a.com", "/", None, "block")]
