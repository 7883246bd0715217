"""Substring join implemented as an equi-join.

A join on ``contains`` alone compares every text with every fragment. Instead, each fragment is
keyed by its prefix (the anchor), each text is exploded into n-grams of the prefix lengths, and only
candidate pairs with matching keys get the full ``contains`` check.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.operators.distribution import fits_broadcast_threshold, join_lookup
from wagelens.workspace import checkpoint

# A fragment is keyed by its longest prefix with one of these lengths. Fewer lengths mean fewer
# lookups per text; longer prefixes mean fewer false-positive candidates.
_ANCHOR_LENGTHS = (12, 6, 3, 1, 0)


def _substrings(text_col: str, length: int) -> Column:
    if length == 0:
        return F.array(F.lit(""))
    return F.regexp_extract_all(text_col, F.lit(f"(?s)(?=(.{{{length}}}))."), 1)


def join_contained(
    texts: DataFrame,
    text_col: str,
    fragments: DataFrame,
    fragment_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Inner-join on the ``within`` columns where ``text_col`` literally contains ``fragment_col``.

    An empty fragment matches every non-null text. Deduplicate ``texts`` to avoid repeated lookups.
    """
    anchor = F.coalesce(
        *(
            F.when(F.length(fragment_col) >= n, F.substring(fragment_col, 1, n))
            for n in _ANCHOR_LENGTHS
        )
    )
    prefix_index = checkpoint(
        fragments.filter(F.col(fragment_col).isNotNull()).withColumn("anchor", anchor)
    )
    lengths = sorted(
        prefix_index.agg(F.collect_set(F.length("anchor"))).first()[0]
    ) or [0]
    ngrams = F.array_distinct(
        F.concat(*(_substrings(text_col, length) for length in lengths))
    )
    exploded = texts.withColumn("anchor", F.explode(ngrams))
    join_keys = [*within, "anchor"]
    if fits_broadcast_threshold(prefix_index):
        candidates = exploded.join(F.broadcast(prefix_index), join_keys)
    else:
        # The join keys are skewed: every text has the empty anchor and most have common letters.
        candidates = join_lookup(exploded, prefix_index, *join_keys, spread_by=text_col)
    return candidates.filter(F.contains(text_col, fragment_col)).drop("anchor")
