"""Recommend postings for resumes by TF-IDF or embedding similarity."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.functions.text import terms
from wagelens.ml.embeddings import embed, fit_word_vectors
from wagelens.ml.nearest import find_nearest_neighbours
from wagelens.operators.distribution import GroupSummary
from wagelens.workspace import checkpoint

# Limits on the broadcast IDF table: the number of frequent terms, and the bytes per term.
_COMMON_TERMS, _COMMON_TERM_BYTES = 2**15, 100


def _prepare_candidates(curated: DataFrame) -> DataFrame:
    """Deduplicate descriptions, keeping the smallest id, so duplicates do not fill the results."""
    deduplicated_df = curated.groupBy("description").agg(
        F.min("posting_id").alias("id")
    )
    return checkpoint(deduplicated_df.withColumnRenamed("description", "text"))


def _prepare_resume_queries(resumes: DataFrame) -> DataFrame:
    non_null_df = resumes.filter(F.col("resume_text").isNotNull())
    return non_null_df.select(
        F.col("resume_id").alias("id"), F.col("resume_text").alias("text")
    )


def _rename_match_columns(pairs: DataFrame) -> DataFrame:
    return pairs.withColumnsRenamed(
        {"query_id": "resume_id", "candidate_id": "posting_id"}
    )


def _weight_terms(
    common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute TF-IDF weights for each text's ``terms`` found in ``common`` or its ``rare`` list."""
    for batch in batches:
        rare_idf = pa.RecordBatch.from_struct_array(batch["rare"].flatten())
        idf_table = pa.concat_tables(
            [common.value, pa.table(rare_idf).cast(common.value.schema)]
        )
        vocabulary = idf_table["term"].combine_chunks()
        term_indices = (
            pc.index_in(batch["terms"].flatten(), vocabulary).fill_null(-1).to_numpy()
        )
        rows = pc.list_parent_indices(batch["terms"]).to_numpy()
        flat_indices, counts = np.unique(
            (rows * len(vocabulary) + term_indices)[term_indices >= 0],
            return_counts=True,
        )
        rows, term_indices = np.divmod(flat_indices, len(vocabulary))
        bounds = np.searchsorted(rows, np.arange(len(batch) + 1))
        axes = pa.ListArray.from_arrays(bounds, vocabulary.take(term_indices))
        values = pa.ListArray.from_arrays(
            bounds, counts * idf_table["rarity"].to_numpy()[term_indices]
        )
        yield pa.record_batch({"id": batch["id"], "axes": axes, "values": values})


class _TfIdf:
    """TF-IDF vectorizer, with inverse document frequencies computed from the candidates.

    A few common terms make up nearly all of any text, so their IDF is broadcast and applied
    map-side. Only the remaining terms, which are unbounded in number, are shuffled to join their
    IDF.
    """

    def __init__(self, candidates: DataFrame) -> None:
        idf = F.log((candidates.count() + 1) / (F.col("texts") + 1))
        counts = self._uses(candidates).groupBy("term").agg(F.count("*").alias("texts"))
        counts = checkpoint(counts.withColumn("rarity", idf))
        short_terms = counts.filter(F.octet_length("term") <= _COMMON_TERM_BYTES)
        common = checkpoint(
            short_terms.orderBy(F.desc("texts"), "term").limit(_COMMON_TERMS)
        )
        self._common_terms = F.broadcast(common.select("term"))
        self._common = common.sparkSession.sparkContext.broadcast(
            common.drop("texts").toArrow()
        )
        self._rare = GroupSummary(
            checkpoint(self._without_common(counts)), ["term"], "texts"
        )

    def vectors(self, texts: DataFrame) -> DataFrame:
        """Return sparse TF-IDF vectors, dropping terms that appear in no candidate."""
        rare_terms = self._rare.join_to(
            self._without_common(self._uses(texts)), spread_by="id"
        )
        rare_by_id = rare_terms.groupBy("id").agg(
            F.collect_set(F.struct("term", "rarity")).alias("rare")
        )
        tokenized_df = texts.join(rare_by_id.hint("merge"), "id", "left").withColumn(
            "terms", terms("text")
        )
        schema = "id long, axes array<string>, values array<double>"
        input_df = tokenized_df.select(F.col("id").cast("long"), "terms", "rare")
        return input_df.mapInArrow(partial(_weight_terms, self._common), schema)

    @staticmethod
    def _uses(texts: DataFrame) -> DataFrame:
        return texts.select(
            "id", F.explode(F.array_distinct(terms("text"))).alias("term")
        )

    def _without_common(self, df: DataFrame) -> DataFrame:
        return df.join(self._common_terms, "term", "left_anti")


def match_by_tfidf(
    curated: DataFrame, resumes: DataFrame, count: int = 10
) -> DataFrame:
    """Return the top ``count`` descriptions for each resume by TF-IDF cosine similarity."""
    candidates = _prepare_candidates(curated)
    tf_idf = _TfIdf(candidates)
    queries = tf_idf.vectors(_prepare_resume_queries(resumes))
    return _rename_match_columns(
        find_nearest_neighbours(queries, tf_idf.vectors(candidates), count)
    )


def match_by_embedding(
    curated: DataFrame,
    resumes: DataFrame,
    count: int = 10,
    dimensions: int = 48,
    passes: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Return each resume's nearest descriptions, using embeddings trained on the descriptions.

    A match does not require shared terms. A text with only out-of-vocabulary words has no matches.
    """
    candidates = _prepare_candidates(curated)
    embedding = embed(
        "text", fit_word_vectors(candidates, dimensions, passes, seed)
    ).alias("values")
    axes = F.sequence(F.lit(1), F.lit(dimensions)).alias("axes")
    queries = _prepare_resume_queries(resumes).select("id", axes, embedding)
    # Checkpoint first, so that a task does not hold one Python worker to embed and another to search.
    embedded_df = checkpoint(candidates.select("id", embedding))
    return _rename_match_columns(
        find_nearest_neighbours(
            queries, embedded_df.select("id", axes, "values"), count
        )
    )
