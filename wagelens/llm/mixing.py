"""Mix sources to target weights using Pareto order sampling.

See Rosén, "On sampling with probability proportional to size" (1997). Each document first gets one
copy for every full pass over its source that fits in the source's target. The remainder is filled
by a fixed-size sample: documents are ranked by the ratio of random odds to inclusion odds, and
those with the lowest ratios get one extra copy.

A document's inclusion probability is proportional to its size, as if words were sampled and their
entire documents selected. Each source is stratified by document size, so a fixed number of
documents also gives a nearly fixed number of words. Only counts are shuffled, never documents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelens.llm.documents import deterministic_uniform
from wagelens.operators.distribution import GroupSummary, join_summary
from wagelens.workspace import checkpoint_to_parquet


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to the sources, ordered by code point with nulls last."""
    source_idx = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.get(F.array(*map(F.lit, weights)), source_idx % len(weights))


def _running_sum(value: Column, window: Window) -> Column:
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _allocate_source_targets(
    sources_df: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Allocate the word budget by ``weight``, redistributing whatever exceeds a source's capacity.

    Uses water-filling: sources saturate in order of capacity per unit weight. Each source gives a
    candidate level (words per unit weight) by assuming that exactly the preceding sources are
    saturated. The true level is the maximum of these candidates.
    """
    weight = F.col("weight")
    capacity = F.col("source_size") * float(max_copies)
    global_window = Window.partitionBy()
    saturation_window = Window.orderBy(
        F.try_divide(capacity, weight).asc_nulls_last(), "source"
    )
    remaining_words = (
        total_share * F.sum("source_size").over(global_window)
        - _running_sum(capacity, saturation_window)
        + capacity
    )
    remaining_weight = (
        F.sum(weight).over(global_window)
        - _running_sum(weight, saturation_window)
        + weight
    )
    levels_df = sources_df.withColumn(
        "level", F.when(weight > 0, remaining_words / remaining_weight)
    )
    target = F.least(
        capacity, weight * F.zeroifnull(F.max("level").over(global_window))
    )
    return levels_df.select("source", "source_size", target.alias("target"))


def _with_sampling_rates(size_counts_df: DataFrame) -> DataFrame:
    """Add each source's guaranteed copies (``whole``) and residual sampling rate (``chance_per_word``).

    Inclusion probabilities are capped at 1. As in the target allocation, each assumption about which
    document sizes reach the cap gives a candidate rate, and the true rate is the maximum.
    """
    size = F.col("size")
    word_count = F.col("size").cast("double") * F.col("documents")
    base_copies = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    source_window = Window.partitionBy("source")
    larger_doc_words = F.col("source_size") - _running_sum(
        word_count, source_window.orderBy(size)
    )
    remaining_words = (
        F.col("target") - base_copies * F.col("source_size") - larger_doc_words
    )
    rate = F.try_divide(
        remaining_words, _running_sum(word_count * size, source_window.orderBy(size))
    )
    rates_df = size_counts_df.withColumns({"whole": base_copies, "rate": rate})
    return rates_df.withColumn(
        "chance_per_word", F.zeroifnull(F.max("rate").over(source_window))
    )


def _inclusion_probability() -> Column:
    return F.least(F.lit(1.0), F.col("chance_per_word") * F.col("size"))


def _is_probabilistic() -> Column:
    return (_inclusion_probability() > 0) & (_inclusion_probability() < 1)


def _odds_ratio() -> Column:
    draw = F.col("draw")
    return F.try_divide(
        draw * (1 - _inclusion_probability()), (1 - draw) * _inclusion_probability()
    )


def _stratum_key() -> Column:
    """Return a non-null key that groups documents by source and by the bit length of their size."""
    return F.struct("source", F.length(F.bin("size")).alias("digits"))


def _allocate_sample_sizes(strata: Column) -> Column:
    """Round each stratum's expected sample size, carrying the error in words to the next stratum."""

    def allocate_stratum(acc: Column, stratum: Column) -> Column:
        target_words = acc["owed"] + stratum["expected_words"]
        mean_size = F.zeroifnull(
            F.try_divide(stratum["expected_words"], stratum["expected_draws"])
        )
        rounded_draws = F.zeroifnull(
            F.round(F.try_divide(target_words, mean_size))
        ).cast("long")
        draws = F.least(F.greatest(rounded_draws, F.lit(0)), stratum["uncertain"])
        sample_sizes = F.array_append(acc["sizes"], draws)
        return F.struct(
            (target_words - draws * mean_size).alias("owed"),
            sample_sizes.alias("sizes"),
        )

    initial = F.struct(
        F.lit(0.0).alias("owed"), F.array().cast("array<bigint>").alias("sizes")
    )
    return F.aggregate(strata, initial, allocate_stratum)["sizes"]


def _plan_strata(rates_df: DataFrame) -> DataFrame:
    """Return one row per stratum, with its ``sample_size`` and its source's sampling parameters."""
    source_cols = ["source_size", "target", "whole", "chance_per_word"]
    probabilistic_count = F.when(_is_probabilistic(), F.col("documents")).otherwise(0)
    sum_exprs = {
        "documents": F.col("documents"),
        "uncertain": probabilistic_count,
        "expected_draws": probabilistic_count * _inclusion_probability(),
        "expected_words": probabilistic_count
        * _inclusion_probability()
        * F.col("size"),
    }
    strata_df = rates_df.groupBy(
        "source", *source_cols, _stratum_key().alias("stratum")
    ).agg(*(F.sum(expr).alias(name) for name, expr in sum_exprs.items()))
    strata_by_size_desc = F.sort_array(
        F.collect_list(F.struct("stratum", *sum_exprs)), asc=False
    )
    return (
        strata_df.groupBy("source", *source_cols)
        .agg(strata_by_size_desc.alias("part"))
        .withColumn("sample_size", _allocate_sample_sizes(F.col("part")))
        .select(*source_cols, F.inline(F.arrays_zip("part", "sample_size")))
        .select(*source_cols, "part.stratum", "part.documents", "sample_size")
    )


def _compute_stratum_cutoffs(planned_df: DataFrame) -> DataFrame:
    """Return each stratum's cutoff: the odds ratio of the last document in its sample.

    A stratum of n documents is summarised as a histogram of about sqrt(n) odds bins. Only the bin
    containing the cutoff is sorted, so no task sorts more than about sqrt(n) of the stratum's rows.
    """
    odds = F.col("odds")
    binned_df = (
        planned_df.filter(_is_probabilistic())
        .withColumn("odds", _odds_ratio())
        .withColumn("bin", F.floor(odds / (1 + odds) * F.sqrt("documents")))
    )
    stratum_window = Window.partitionBy("stratum")
    count = F.col("count")
    cutoff_rank = F.col("needed")
    preceding_count = _running_sum(count, stratum_window.orderBy("bin")) - count
    cutoff_bins_df = (
        binned_df.groupBy("stratum", "sample_size", "bin")
        .count()
        .select(
            "stratum",
            "bin",
            count,
            (F.col("sample_size") - preceding_count).alias("needed"),
        )
        .filter(cutoff_rank.between(1, count))
    )
    join_keys = ["stratum", "bin"]
    return (
        join_summary(
            binned_df.select(*join_keys, odds),
            cutoff_bins_df,
            join_keys,
            "count",
            spread_by=odds,
        )
        .withColumn("place", F.row_number().over(stratum_window.orderBy(odds)))
        .filter(F.col("place") == cutoff_rank)
        .select("stratum", odds.alias("cutoff"))
    )


class Mixture:
    """Computes the number of copies of each document needed to match the source weights.

    A document's size is its number of whitespace-separated words. ``weight`` is evaluated on one row
    per ``source``; null and negative weights count as zero. The word budget is ``total_share`` times
    the corpus size, and no source contributes more than ``max_copies`` times its own size.

    A null source is treated as a regular source. Null and blank texts have size zero and get only
    the guaranteed copies. Random draws depend only on id, text and ``seed``, so results are
    reproducible, and duplicate rows tie and get the same number of copies.
    """

    def __init__(
        self,
        documents: DataFrame,
        weight: Column,
        total_share: float = 1.0,
        max_copies: int = 2,
        seed: int = 0,
    ) -> None:
        word_count = F.zeroifnull(
            F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
        ).cast("long")
        self._with_texts = documents.select(
            F.struct("*").alias("document"),
            "doc_id",
            "source",
            word_count.alias("size"),
            deterministic_uniform("mixing", seed).alias("draw"),
        ).withColumn("stratum", _stratum_key())
        self._measured = checkpoint_to_parquet(self._with_texts.drop("document"))

        size_counts_df = self._measured.groupBy("source", "size").agg(
            F.count("*").alias("documents")
        )
        sources_df = self._measured.groupBy("source").agg(
            F.sum("size").alias("source_size")
        )
        sources_df = sources_df.withColumn(
            "weight", F.greatest(weight.cast("double"), F.lit(0.0))
        )
        targets_df = _allocate_source_targets(sources_df, total_share, max_copies)
        targets_df = targets_df.withColumnRenamed("source", "supplier")
        rates_df = _with_sampling_rates(
            size_counts_df.join(
                targets_df, F.col("source").eqNullSafe(F.col("supplier"))
            )
        )

        strata_df = checkpoint_to_parquet(_plan_strata(rates_df))
        self._strata = GroupSummary(strata_df, ["stratum"], "documents")
        cutoffs_df = _compute_stratum_cutoffs(
            self._strata.join_to(self._measured, spread_by="draw")
        )
        self._strata.summary = checkpoint_to_parquet(
            strata_df.join(cutoffs_df, "stratum", "left")
        )

    def _with_copies(self, df: DataFrame) -> DataFrame:
        is_sampled = F.coalesce(
            (_inclusion_probability() == 1) | (_odds_ratio() <= F.col("cutoff")),
            F.lit(False),
        )
        planned_df = self._strata.join_to(df, spread_by="draw")
        return planned_df.withColumn(
            "copies", (F.col("whole") + is_sampled.cast("int")).cast("int")
        )

    def allotment(self) -> DataFrame:
        """Return each row's size, its source's size and target, and its sampled words (``taken``)."""
        return self._with_copies(self._measured).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("copies") * F.col("size")).alias("taken"),
            "source",
            "copies",
            (F.col("whole") + _inclusion_probability()).alias("expected_copies"),
        )

    def documents(self) -> DataFrame:
        """Return the mixed dataset: each input row, with all its columns, once per allocated copy."""
        return self._with_copies(self._with_texts).select(
            F.inline(F.array_repeat("document", F.col("copies")))
        )
