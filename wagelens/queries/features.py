"""Queries that expose each feature engineering step of the salary models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.ml import features, training
from wagelens.ml.splits import with_test_flag
from wagelens.queries.inputs import curated_postings


def tokenize_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each curated description as the salary models do."""
    tokenized_df = features.tokenize(curated_postings(spark, data_dir))
    return tokenized_df.withColumn("token_count", F.size("words"))


def fit_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model vocabulary: the most frequent description terms, with their indexes."""
    return training.fit_vocabulary(
        training.aggregate_distinct_texts(curated_postings(spark, data_dir))
    )


def binary_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each curated description as a binary bag of words over the vocabulary."""
    curated_df = curated_postings(spark, data_dir)
    encoder = training.TrainingSet.of(curated_df)
    vector_size = F.lit(encoder.width).alias("vector_size")
    return encoder.encode(curated_df).select("posting_id", vector_size, "term_indexes")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the 20% of curated postings held out for model evaluation."""
    return with_test_flag(curated_postings(spark, data_dir)).select(
        "posting_id", "is_test"
    )
