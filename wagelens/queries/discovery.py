"""Text-mining queries: market segments, canonical titles, remote inference and resume matching."""

from pyspark.sql import DataFrame, SparkSession

from wagelens.ml import matching, remote, segments, titles
from wagelens.operators.mentions import skill_gaps
from wagelens.queries.inputs import curated_postings, raw_postings
from wagelens.sources.tables import read_table


def resume_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten postings for each resume by TF-IDF similarity."""
    resumes = read_table(spark, data_dir, "resumes")
    return matching.match_by_tfidf(curated_postings(spark, data_dir), resumes)


def resume_matches_by_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest postings for each resume, using embeddings trained on descriptions."""
    resumes = read_table(spark, data_dir, "resumes")
    return matching.match_by_embedding(curated_postings(spark, data_dir), resumes)


def resume_skill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skills each resume lacks that its top ten matches require, with associated pay."""
    return skill_gaps(
        resume_matches(spark, data_dir),
        curated_postings(spark, data_dir),
        read_table(spark, data_dir, "resumes"),
        read_table(spark, data_dir, "skill_terms"),
    )


def infer_remote_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each posting's probability of being remote, rather than treating null as false."""
    return remote.predict_remote_probabilities(raw_postings(spark, data_dir))


def market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster descriptions into twelve job-market segments and report pay per segment."""
    return segments.segment_market(curated_postings(spark, data_dir))


def canonical_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each posting a learned canonical title, for pay reports at a finer grain than role."""
    return titles.canonical_titles(curated_postings(spark, data_dir))
