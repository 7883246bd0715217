"""Frequency and salary statistics for the benefits, skills and terms mentioned in postings.

Tokenizing text costs far more than shuffling it, and the store contains many duplicates. Postings
are therefore first aggregated to distinct texts with counts, so each text is tokenized only once.
"""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelens.functions.text import split_distinct_items, terms
from wagelens.operators.distribution import (
    fits_broadcast_threshold,
    join_lookup,
    ensure_parallelism,
)
from wagelens.schema import SALARY
from wagelens.workspace import checkpoint

_WORD_CHARACTER = "[a-z0-9]"
_COPIES_PER_PIECE = 100_000


def _aggregate_duplicates(curated: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate on ``keys``, keeping the minimum ``posting_id``, a count and salary stats."""
    return checkpoint(
        curated.groupBy(*keys).agg(
            F.min("posting_id").alias("posting_id"),
            F.count("*").alias("copies"),
            F.avg(SALARY).alias("mean"),
            F.var_pop(SALARY).alias("variance"),
            F.min(SALARY).alias("least"),
            F.max(SALARY).alias("greatest"),
        )
    )


def _count_and_mean() -> list[Column]:
    """Return posting count and weighted mean salary over :func:`_aggregate_duplicates` rows."""
    postings = F.sum("copies")
    salary_sum = F.sum(F.col("copies") * F.col("mean"))
    return [postings.alias("postings"), (salary_sum / postings).alias("average_salary")]


def _pay_by_item(texts: DataFrame, items: Column, name: str) -> DataFrame:
    return (
        texts.withColumn(name, F.explode(items)).groupBy(name).agg(*_count_and_mean())
    )


def benefit_pay(curated: DataFrame) -> DataFrame:
    """Compute each benefit's frequency and the mean salary of postings with and without it."""
    benefit_lists = _aggregate_duplicates(curated, "benefits")
    total_count, overall_mean = map(
        F.lit, benefit_lists.agg(*_count_and_mean()).first()
    )
    postings = F.col("postings")
    mean = F.col("average_salary")
    salary_sum_without = total_count * overall_mean - postings * mean
    return _pay_by_item(
        benefit_lists, split_distinct_items("benefits"), "benefit"
    ).select(
        "benefit",
        "postings",
        (postings / total_count).alias("posting_share"),
        mean.alias("salary_with"),
        F.try_divide(salary_sum_without, total_count - postings).alias(
            "salary_without"
        ),
    )


def term_correlations(curated: DataFrame, min_postings: int = 5) -> DataFrame:
    """Compute the point-biserial correlation between salary and each description term's presence.

    It is derived from the count and mean salary of the postings that contain the term, so postings
    without the term are never enumerated.
    """
    texts = _aggregate_duplicates(curated, "description")
    total_count, overall_mean = map(F.lit, texts.agg(*_count_and_mean()).first())
    sum_squares = F.sum(
        F.col("copies") * (F.col("variance") + (F.col("mean") - overall_mean) ** 2)
    )
    stddev = F.when(
        F.min("least") < F.max("greatest"), F.sqrt(sum_squares / total_count)
    )
    overall_stddev = F.lit(texts.agg(stddev).first()[0])

    postings = F.col("postings")
    z_score = F.try_divide(F.col("average_salary") - overall_mean, overall_stddev)
    return (
        _pay_by_item(ensure_parallelism(texts), F.array_distinct(terms()), "term")
        .filter(postings >= min_postings)
        .withColumn(
            "correlation",
            z_score * F.sqrt(F.try_divide(postings, total_count - postings)),
        )
    )


def _build_phrase_index(skill_terms: DataFrame) -> DataFrame:
    """Index each valid phrase by its longest word, with a regex that verifies a full match."""
    phrase = F.lower("phrase")
    words = F.array_append(
        F.regexp_extract_all(phrase, F.lit(f"{_WORD_CHARACTER}+"), 0), ""
    )
    longest = F.array_max(
        F.transform(words, lambda w: F.struct(F.length(w), w.alias("word")))
    )
    escaped = F.regexp_replace(phrase, r"\p{Punct}", r"\\$0")
    pattern = F.concat(
        F.lit(f"(?<!{_WORD_CHARACTER})"), escaped, F.lit(f"(?!{_WORD_CHARACTER})")
    )
    valid_terms = skill_terms.filter((F.col("skill") != "") & (F.col("phrase") != ""))
    return valid_terms.select(
        "skill",
        phrase.alias("phrase"),
        longest["word"].alias("word"),
        pattern.alias("pattern"),
    ).distinct()


def skill_mentions(
    postings: DataFrame, skill_terms: DataFrame, *keep: str
) -> DataFrame:
    """Return one row per posting that mentions any skill, with its set of ``skills``.

    A match must not be adjacent to a letter or digit, so every word of a matching phrase is a
    whole token of the description. This allows an equi-join on one word to find candidates. Only
    phrases that differ from their join key then need to be verified against the full text.
    """
    phrases = checkpoint(_build_phrase_index(skill_terms))
    descriptions = ensure_parallelism(
        postings.select("posting_id", "description", *keep)
    )
    texts = descriptions.select(
        "posting_id", F.lower("description").alias("text"), *keep
    )
    # Phrases with no words have an empty join key. The leading space yields a token to match it.
    words = F.split(F.concat(F.lit(" "), "text"), "[^a-z0-9]+")
    tokens = texts.withColumn("word", F.explode(F.array_distinct(words)))
    if fits_broadcast_threshold(phrases):
        candidates = tokens.join(F.broadcast(phrases), "word")
    else:
        matched = join_lookup(
            tokens["posting_id", "word"], phrases, "word", spread_by="posting_id"
        )
        candidates = matched.join(texts, "posting_id")
    is_phrase_match = F.contains("text", "phrase") & F.regexp_like("text", "pattern")
    mentions = candidates.filter((F.col("phrase") == F.col("word")) | is_phrase_match)
    return mentions.groupBy("posting_id", *keep).agg(
        F.collect_set("skill").alias("skills")
    )


def skill_demand(curated: DataFrame, skill_terms: DataFrame) -> DataFrame:
    """Aggregate posting count, share of the role's postings and mean salary by skill and role."""
    texts = _aggregate_duplicates(curated, "description", "title_category")
    role_sizes = texts.groupBy("title_category").agg(F.sum("copies").alias("role_size"))
    share = (F.col("postings") / F.col("role_size")).alias("category_share")
    return (
        skill_mentions(texts, skill_terms, "title_category", "copies", "mean")
        .withColumn("skill", F.explode("skills"))
        .groupBy("skill", "title_category")
        .agg(*_count_and_mean())
        .join(role_sizes, "title_category")
        .select("skill", "title_category", "postings", share, "average_salary")
    )


def skill_gaps(
    matches: DataFrame, curated: DataFrame, resumes: DataFrame, skill_terms: DataFrame
) -> DataFrame:
    """Find skills that a resume lacks but its matches mention, with market demand and salary.

    ``matches`` must pair each ``resume_id`` with the minimum ``posting_id`` of a description, as
    both matching methods do. ``gap_rank`` orders skills by descending match count, then by
    descending overall posting count.
    """
    texts = _aggregate_duplicates(curated, "description")
    mentions = checkpoint(skill_mentions(texts, skill_terms, "copies", "mean"))
    market_stats = _pay_by_item(mentions, F.col("skills"), "skill").withColumnsRenamed(
        {"postings": "market_postings", "average_salary": "market_salary"}
    )
    skill = F.explode("skills").alias("skill")
    as_postings = resumes["resume_id", "resume_text"].toDF("posting_id", "description")
    resume_skills = skill_mentions(as_postings, skill_terms).withColumnRenamed(
        "posting_id", "resume_id"
    )

    pairs = matches["resume_id", "posting_id"]
    required_skills = join_lookup(
        pairs, mentions["posting_id", "skills"], "posting_id", spread_by="resume_id"
    )
    gaps = (
        required_skills.select("resume_id", skill)
        .groupBy("resume_id", "skill")
        .agg(F.count("*").alias("matches"))
        .join(
            resume_skills.select("resume_id", skill),
            ["resume_id", "skill"],
            "left_anti",
        )
    )
    rank_order = [F.desc("matches"), F.desc("market_postings"), "skill"]
    rank = F.row_number().over(Window.partitionBy("resume_id").orderBy(*rank_order))
    return join_lookup(gaps, market_stats, "skill", spread_by="resume_id").select(
        "resume_id",
        "skill",
        "matches",
        "market_postings",
        "market_salary",
        rank.alias("gap_rank"),
    )


def _expand_to_baskets(mentions: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, since FPGrowth does not support weights.

    Large counts are split into chunks and repartitioned to avoid skew.
    """
    offsets = F.sequence(F.lit(0), F.col("copies") - 1, F.lit(_COPIES_PER_PIECE))
    chunks = mentions.withColumn("start", F.explode(offsets)).repartition(
        "posting_id", "start"
    )
    chunk_size = F.least(
        F.col("copies") - F.col("start"), F.lit(_COPIES_PER_PIECE)
    ).cast("int")
    return checkpoint(chunks).select(
        F.explode(F.array_repeat("skills", chunk_size)).alias("skills")
    )


def frequent_skill_sets(
    curated: DataFrame,
    skill_terms: DataFrame,
    min_percent: float = 1,
    min_postings: int = 5,
) -> DataFrame:
    """Mine frequent itemsets of two or more skills, with support measured over all postings."""
    texts = _aggregate_duplicates(curated, "description")
    total_count = texts.agg(F.zeroifnull(F.sum("copies"))).first()[0]
    min_count = max(min_postings, math.ceil(total_count * min_percent / 100))
    mentions = skill_mentions(texts, skill_terms, "copies")
    baskets = _expand_to_baskets(mentions.filter(F.size("skills") >= 2))
    # FPGrowth rounds minSupport * basket count up, so subtract 0.5 to avoid overshooting min_count.
    min_support = min(1.0, (min_count - 0.5) / max(baskets.count(), 1))
    itemsets = (
        FPGrowth(itemsCol="skills", minSupport=min_support).fit(baskets).freqItemsets
    )
    return itemsets.filter(
        (F.size("items") >= 2) & (F.col("freq") >= min_count)
    ).select(
        F.array_join(F.sort_array("items"), "|").alias("skills"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("postings"),
        (F.col("freq") / total_count).alias("support"),
    )
