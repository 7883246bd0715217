"""Normalize job titles to canonical titles learned from posting titles and descriptions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.functions.text import terms
from wagelens.operators.distribution import join_lookup, join_summary
from wagelens.operators.substrings import join_contained
from wagelens.schema import SALARY
from wagelens.workspace import checkpoint

# Seniority modifiers, which do not change the underlying role.
_LEVELS = r"senior|sr|junior|jr|principal|staff|lead|associate|intern|trainee|iv|i{1,3}"
_LEVEL_WORD = rf"(?U)\b(?:{_LEVELS})\b\.?"
# Delimiters that separate the role from qualifiers such as a team, location or note.
_QUALIFIER_DELIMITER = r"[,;:|()\[\]]|(?:\A|\s)\p{Pd}(?:\s|\z)"

_TITLE = "canonical_title"


def extract_core_title(title: Column | str) -> Column:
    """Lowercase a title and strip its seniority and qualifiers. Empty if nothing remains."""
    parts = F.split(
        F.regexp_replace(F.lower(title), _LEVEL_WORD, " "), _QUALIFIER_DELIMITER
    )
    cleaned = F.transform(
        parts, lambda part: F.trim(F.regexp_replace(part, r"(?U)\s+", " "))
    )
    return F.coalesce(F.get(F.array_remove(cleaned, ""), 0), F.lit(""))


def _match_by_title(core_titles: DataFrame, min_companies: int) -> DataFrame:
    """Match each core title to the longest canonical title it contains as whole words, or null.

    A core title is canonical if at least ``min_companies`` companies use it, so a single
    high-volume employer cannot define one.
    """
    padded = F.concat(F.lit(" "), "core", F.lit(" "))
    canonical = core_titles.filter(
        (F.col("core") != "") & (F.col("companies") >= min_companies)
    )
    phrases = canonical.select(
        F.col("core").alias(_TITLE), "companies", padded.alias("phrase")
    )
    longest = F.min(F.struct(-F.length("phrase"), -F.col("companies"), _TITLE))[_TITLE]
    matches = join_contained(
        core_titles.select("core", padded.alias("text")), "text", phrases, "phrase"
    )
    return core_titles.join(
        matches.groupBy("core").agg(longest.alias(_TITLE)), "core", "left"
    )


def _match_by_description(matched: DataFrame, unmatched: DataFrame) -> DataFrame:
    """Predict the canonical title of each unmatched posting by a weighted vote of its terms.

    A term's vote is ``P(title | term) * log(P(title | term) / P(title))``, estimated from the
    matched postings. It votes for every title whose probability exceeds the prior, however small
    that probability is. Postings with no votes are omitted.
    """
    term = F.explode(F.array_distinct(terms())).alias("term")
    pair_counts = checkpoint(
        matched.select(_TITLE, term).groupBy("term", _TITLE).count()
    )
    term_stats = pair_counts.groupBy("term").agg(
        F.sum("count").alias("uses"), F.count("*").alias("titles")
    )
    posterior = F.col("count") / (F.col("uses") + 1)
    pair_stats = join_summary(
        pair_counts, term_stats, ["term"], "titles", spread_by=_TITLE
    )
    priors = matched.groupBy(_TITLE).agg(
        (F.count("*") / matched.count()).alias("usual")
    )
    vote = (posterior * F.log(posterior / F.col("usual"))).alias("vote")
    votes = (
        join_lookup(pair_stats, priors, _TITLE, spread_by="term")
        .filter(posterior > F.col("usual"))
        .groupBy("term")
        .agg(F.collect_list(F.struct(_TITLE, vote)).alias("votes"))
    )
    return (
        join_lookup(
            unmatched.select("posting_id", term), votes, "term", spread_by="posting_id"
        )
        .select("posting_id", F.inline("votes"))
        .groupBy("posting_id", _TITLE)
        .agg(F.round(F.sum("vote"), 9).alias("votes"))
        .groupBy("posting_id")
        .agg(F.max(F.struct("votes", _TITLE))[_TITLE].alias("guess"))
    )


def canonical_titles(curated: DataFrame, min_companies: int = 3) -> DataFrame:
    """Assign each posting a canonical title, with that title's posting count and mean salary.

    ``matched_by`` is ``title`` when the posting's title contains a canonical one. The remaining
    postings are classified by ``description``, falling back to ``other`` if no title matches.
    """
    postings = curated.withColumn("core", extract_core_title("title"))
    core_titles = checkpoint(
        postings.groupBy("core").agg(
            F.count("*").alias("postings"),
            F.count_distinct("company").alias("companies"),
        )
    )
    title_matches = _match_by_title(core_titles, min_companies)
    postings = join_summary(
        postings, title_matches, ["core"], "postings", spread_by="posting_id"
    )

    is_matched = F.col(_TITLE).isNotNull()
    predictions = _match_by_description(
        postings.filter(is_matched), postings.filter(~is_matched)
    )
    assignments = checkpoint(
        postings.join(predictions, "posting_id", "left").select(
            "posting_id",
            "title",
            SALARY,
            F.coalesce(_TITLE, "guess", F.lit("other")).alias(_TITLE),
            F.when(is_matched, "title").otherwise("description").alias("matched_by"),
        )
    )
    title_stats = assignments.groupBy("canonical_title").agg(
        F.count("*").alias("title_postings"), F.avg(SALARY).alias("title_salary")
    )
    return join_summary(
        assignments, title_stats, ["canonical_title"], "title_postings", "posting_id"
    ).select(
        "posting_id",
        "title",
        "canonical_title",
        "matched_by",
        "title_postings",
        "title_salary",
    )
