"""Five-stage pipeline that turns raw documents into training tokens.

Each stage takes the Spark session, the previous stage's output and the input data directory.
Stage outputs are checkpointed to Parquet to avoid recomputation. Extra columns pass through
every stage except the last, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from wagelens.llm.decontamination import BenchmarkLeaks
from wagelens.llm.queries import (
    encode_documents,
    mix_sources,
    read_table,
    sample_by_quality,
)
from wagelens.llm.simhash import NearDuplicateClusters
from wagelens.session import build_session
from wagelens.workspace import checkpoint_to_parquet


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that do not resemble those labelled as high quality.

    Null and blank texts get a neutral score. Duplicate rows are kept or dropped together.
    """
    return sample_by_quality(docs, read_table(spark, sf_dir, "labels")).documents()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Duplicate rows share a cluster, as do all null and blank texts. Null ids sort last.
    """
    return NearDuplicateClusters(docs, shingle_words=4, max_distance=4).first_of_each()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return BenchmarkLeaks(
        docs, read_table(spark, sf_dir, "benchmark")
    ).clean_documents()


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match each source's target weight.

    Upsampled copies keep their original id. A null source is treated as a separate source.
    """
    return mix_sources(docs).documents()


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the token shards, then read them back to return each document's offset and checksum.

    Every row is written, including duplicates. Null and empty texts encode to just the end token.
    """
    return encode_documents(docs, output_dir).checksums()


STAGES = [
    ("quality", keep_good_documents),
    ("near_copies", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table. Shards are retained if ``output_dir`` is set."""
    docs = read_table(spark, sf_dir, "documents")
    *transform_stages, (_, final_stage) = STAGES
    for _, stage in transform_stages:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return checkpoint_to_parquet(final_stage(spark, docs, sf_dir, output_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder that holds the tables, each as <name>.parquet"
    )
    parser.add_argument("output", help="folder in which to create tokens/")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output).show()
