"""Allow or block pages using host and path rules, without joining pages to rules.

Each URL is expanded into every ``host suffix + path prefix`` key that could match a rule. The keys
of all pages form the universe of a Bloom filter cascade that holds the rules, so the verdict is an
exact per-row expression. Pages are never shuffled, so a host with very many pages causes no data
skew.
"""

import math
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.llm.bloom_cascade import build_cascade
from wagelens.workspace import checkpoint_to_parquet

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_RULE_MATCH_TYPE = "struct<length: int, blocks: boolean, rule: string>"


def create_rules_df(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a rules DataFrame for :func:`classify_urls` from a few (verdict, host, path) tuples."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    return (
        spark.range(0, 1, 1, 1).select(F.inline(rows)).toDF("verdict", "host", "path")
    )


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Return one row per rule ``key``, with its number of host ``labels`` and path ``length``."""
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    return (
        rules.filter(host.rlike(r"\A[^/]+\z") & path.rlike(r"\A(/|\z)"))
        .filter(F.col("verdict").isin("allow", "block"))
        .groupBy(
            F.concat(host, path).alias("key"),
            F.size(F.split(host, r"\.")).alias("labels"),
            F.length(path).alias("length"),
        )
        .agg(F.max(F.col("verdict") == "block").alias("blocks"))
    )


def _longest_matching_rule(urls: DataFrame, rules: DataFrame) -> Column:
    """Return the longest rule that matches each row of ``urls``, or null if none matches."""
    shapes_json = rules.agg(
        F.to_json(F.collect_set(F.struct("labels", "length")))
    ).first()[0]
    candidate_keys = F.transform(
        F.from_json(F.lit(shapes_json), "array<struct<labels: int, length: int>>"),
        lambda shape: F.concat(
            F.call_function(
                "substring_index", F.col("host"), F.lit("."), -shape["labels"]
            ),
            F.left("path", shape["length"]),
        ),
    )
    rule_cascade = build_cascade(
        rules, urls.select(F.explode(candidate_keys).alias("key"))
    )
    block_cascade = build_cascade(rules.filter("blocks"), rules)
    matches = F.transform(
        F.filter(candidate_keys, rule_cascade.contains),
        lambda key: F.struct(F.length(key), block_cascade.contains(key), key).cast(
            _RULE_MATCH_TYPE
        ),
    )
    return F.array_max(matches)


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    keep_columns: Sequence[str] = ("page_id",),
    unlisted: str = "allow",
    rules_per_pass: int = 1_000_000,
) -> DataFrame:
    """Return each page's ``keep_columns`` with its ``host``, ``path``, ``rule`` and ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lower-cased; the path
    continues to ``?`` or ``#``. Both are empty if ``url`` is null or has no ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule matches its host and all subdomains if
    its path is a prefix of the page's; a null path matches every path. The longest match takes
    precedence, and ties resolve to block. Rules without a host or a verdict of allow or block are
    ignored. Unmatched pages get a null rule and the verdict ``unlisted``. Pages are not
    deduplicated.

    Cascades are embedded in the query plan, so more than ``rules_per_pass`` rules are applied in
    multiple passes.
    """
    url = F.coalesce("url", F.lit(""))
    urls = pages.select(
        F.struct(*keep_columns).alias("kept"),
        _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        F.lit(None).cast(_RULE_MATCH_TYPE).alias("fit"),
    )
    rules = checkpoint_to_parquet(_normalize_rules(rules))
    num_passes = math.ceil(rules.count() / rules_per_pass)
    for pass_index in range(num_passes):
        urls = checkpoint_to_parquet(urls) if pass_index else urls
        rule_batch = rules.filter(
            F.pmod(F.xxhash64("key"), F.lit(num_passes)) == pass_index
        )
        urls = urls.withColumn(
            "fit", F.greatest("fit", _longest_matching_rule(urls, rule_batch))
        )
    is_blocked = F.col("fit.blocks")
    verdict = F.when(is_blocked, "block").when(~is_blocked, "allow").otherwise(unlisted)
    return urls.select("kept.*", "host", "path", "fit.rule", verdict.alias("verdict"))
