"""Queries that run the corpus operators on a data directory with production settings.

The directory contains the ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``
tables, each stored as a Parquet file or directory named ``<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.llm.decontamination import BenchmarkLeaks
from wagelens.llm.encoding import Encoder
from wagelens.llm.hamming_search import find_nearest_codes, pack_sign_bits
from wagelens.llm.importance import ImportanceSample
from wagelens.llm.line_dedup import deduplicate_lines
from wagelens.llm.mixing import Mixture, round_robin_weights
from wagelens.llm.simhash import NearDuplicateClusters
from wagelens.llm.token_shards import TokenShards, write_shards
from wagelens.llm.toxicity import fit_toxicity
from wagelens.llm.url_filter import classify_urls, create_rules_df
from wagelens.workspace import resolve_output_folder

# Each URL rule is a (verdict, host, path) tuple.
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def sample_by_quality(documents: DataFrame, labels: DataFrame) -> ImportanceSample:
    return ImportanceSample(
        documents, labels.select("doc_id", F.col("quality").alias("label"))
    )


def mix_sources(documents: DataFrame) -> Mixture:
    return Mixture(
        documents, round_robin_weights(SOURCE_WEIGHTS), total_share=1.5, max_copies=2
    )


def encode_documents(
    documents: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> TokenShards:
    """Write token shards to ``<output_dir>/tokens``. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    spark = documents.sparkSession
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    output_path = f"{resolve_output_folder(spark, output_dir)}/tokens"
    return write_shards(
        documents, output_path, Encoder(spark, tokenizer_path, by_word=True), END_ID
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th embedding by Hamming distance of sign bits."""
    embeddings = read_table(spark, data_dir, "embeddings")
    num_bits = embeddings.agg(F.max(F.array_size("embedding"))).first()[0] or 1
    code = pack_sign_bits(F.col("embedding"), num_bits)
    codes_df = embeddings.select(F.col("vec_id").alias("id"), code.alias("code"))
    return find_nearest_codes(
        codes_df, codes_df.filter(F.col("id") % 100 == 0), num_bits, k=10
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to a weighted mix 1.5 times the corpus size."""
    return mix_sources(read_table(spark, data_dir, "documents")).allotment()


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, and report the matching rule."""
    return classify_urls(
        read_table(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    )


def quality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by similarity to those labelled high quality, and flag the selected ones."""
    documents, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return sample_by_quality(documents, labels).ranking()


def token_checksums(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token shards, then read back each document's position, length and checksum."""
    return encode_documents(
        read_table(spark, data_dir, "documents"), output_dir
    ).checksums()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out 20% of the labels."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0)
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", F.col("toxic").alias("label")
    )
    scores_df = fit_toxicity(documents, labels.filter(~is_held_out)).score(documents)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted,
        "toxic_words",
        "spans",
    )


def _format_spans(spans: Column) -> Column:
    formatted_spans = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted_spans, ",")


def _filter_spans_by_kind(*kinds: str) -> Column:
    return F.filter("spans", lambda span: span["kind"].isin(*kinds))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate cluster."""
    clusters_df = NearDuplicateClusters(
        read_table(spark, data_dir, "documents")
    ).components()
    return clusters_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that duplicate an earlier line, exactly or within one edit."""
    return deduplicate_lines(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item, verbatim or with other slot values."""
    documents = read_table(spark, data_dir, "documents")
    return BenchmarkLeaks(documents, read_table(spark, data_dir, "benchmark")).report()
