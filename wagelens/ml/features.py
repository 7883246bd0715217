"""Convert descriptions to binary bag-of-words vectors."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.ml.feature import CountVectorizerModel, SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.functions.text import tokens, tokens_sql
from wagelens.operators.distribution import ensure_parallelism
from wagelens.operators.ordering import top_n
from wagelens.workspace import checkpoint

# Maximum vocabulary size. It also bounds model size, and therefore every broadcast during training.
MAX_TERMS = 262_144
# Number of hash buckets for attribute values. These do not count towards the term limit.
_ATTRIBUTE_BUCKETS = 2**20


def build_tokenizer(attributes: Sequence[str] = ()) -> SQLTransformer:
    """Build the stage that adds ``words``: the description's tokens plus one token per attribute.

    Attribute tokens contain a space, so they cannot collide with description tokens.
    """
    words_sql = tokens_sql("description")
    if attributes:
        attributes_sql = ", ".join(
            f"concat('attribute ', pmod(xxhash64('{name}', `{name}`), {_ATTRIBUTE_BUCKETS}))"
            for name in attributes
        )
        words_sql = f"concat({words_sql}, array({attributes_sql}))"
    return SQLTransformer(statement=f"SELECT *, {words_sql} AS words FROM __THIS__")


def tokenize(postings: DataFrame) -> DataFrame:
    """Return each posting's id and its description tokenized into ``words``."""
    texts = ensure_parallelism(postings.select("posting_id", "description"))
    return texts.select("posting_id", tokens().alias("words"))


def count_terms(texts: DataFrame, weight_column: str | None = None) -> DataFrame:
    """Count each term's ``occurrences`` in ``words`` and the ``postings`` that contain it.

    ``weight_column`` holds the number of postings that a row represents. Each row's distinct words
    are appended to its full word list, which gives both counts without shuffling a row per posting.
    """
    weight = F.col(weight_column) if weight_column else F.lit(1)
    is_occurrence = F.col("place") < F.col("length")
    exploded = F.posexplode(F.concat("words", F.array_distinct("words"))).alias(
        "place", "term"
    )
    return checkpoint(
        texts.select(weight.alias("weight"), F.size("words").alias("length"), "words")
        .select("weight", "length", exploded)
        .groupBy("term")
        .agg(
            F.sum(F.when(is_occurrence, F.col("weight"))).alias("occurrences"),
            F.sum(F.when(~is_occurrence, F.col("weight"))).alias("postings"),
        )
    )


def _min_vocabulary_count(term_counts: DataFrame, max_terms: int) -> int:
    """Return the occurrence cutoff for the top ``max_terms``. The collected histogram is small."""
    histogram = sorted(
        term_counts.groupBy("occurrences").count().collect(), reverse=True
    )
    cumulative = zip(histogram, accumulate(size for _, size in histogram), strict=True)
    return next(
        (occurrences for (occurrences, _), size in cumulative if size >= max_terms), 0
    )


def vocabulary(term_counts: DataFrame, max_terms: int = MAX_TERMS) -> DataFrame:
    """Return the most frequent terms and all attribute tokens, with their ``term_index``.

    Ties are broken by term, so indexes are deterministic. Terms below the frequency cutoff are
    filtered out before ranking.
    """
    order = [F.desc("occurrences"), "term"]
    is_attribute = F.col("term").contains(" ")
    text_terms = term_counts.filter(~is_attribute)
    frequent_terms = text_terms.filter(
        F.col("occurrences") >= _min_vocabulary_count(text_terms, max_terms)
    )
    selected_terms = (
        frequent_terms.orderBy(*order)
        .limit(max_terms)
        .union(term_counts.filter(is_attribute))
    )
    ranked_terms = top_n(selected_terms, order, max_terms + _ATTRIBUTE_BUCKETS, "place")
    return ranked_terms.select(
        "term", (F.col("place") - 1).alias("term_index"), "occurrences", "postings"
    )


def build_vectorizer(terms: DataFrame) -> tuple[CountVectorizerModel, int]:
    """Return the stage that maps ``words`` to binary ``features``, and the vocabulary size.

    The terms are passed within the JVM, as ``from_vocabulary`` would make one Py4J call per term.
    """
    jvm = terms.sparkSession._jvm.org.apache.spark
    sorted_terms = terms.orderBy("term_index").select("term")
    java_terms = getattr(sorted_terms._jdf, "as")(jvm.sql.Encoders.STRING()).collect()
    if len(java_terms) == 0:
        # MLlib requires a non-empty vocabulary. A single space never matches a token.
        return (
            CountVectorizerModel.from_vocabulary(
                [" "], "words", "features", binary=True
            ),
            0,
        )
    model = CountVectorizerModel(jvm.ml.feature.CountVectorizerModel(java_terms))
    return model.setInputCol("words").setOutputCol("features").setBinary(True), len(
        java_terms
    )


def term_indexes(features_column: str = "features") -> Column:
    """Return the indexes of the non-zero features in ascending order."""
    return F.unwrap_udt(features_column)["indices"]
