"""Document keys, deterministic random numbers and label sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.workspace import checkpoint


def document_key() -> Column:
    """Build a non-null key from a row's id and text that sorts by ``doc_id``, nulls last.

    Rows with the same id but different text get different keys; duplicate rows get the same key.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def deterministic_uniform(salt: str, seed: int) -> Column:
    """Return a uniform value in the open interval (0, 1), hashed from a row's id and text.

    Unlike ``rand``, the value is stable across task retries and repartitioning. Different salts
    give independent values.
    """
    row_hash = F.xxhash64(F.lit(f"{salt}/{seed}"), "doc_id", "text")
    return (F.shiftrightunsigned(row_hash, 12) + 0.5) / 2**52


def sample_labels(labels: DataFrame, limit: int) -> DataFrame:
    """Sample at most ``limit`` rows of ``doc_id`` and boolean ``label`` by hashing the id.

    Rows with a null in either column are dropped. Conflicting labels for an id resolve to true.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("boolean")).dropna()
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 12) / 2**52
    # Downsample first so the final top-k stays small, regardless of label and partition counts.
    downsampled = valid_labels.filter(
        sample_key < 2 * limit / max(valid_labels.count(), 1)
    )
    deduplicated = downsampled.groupBy("doc_id").agg(F.max("label").alias("label"))
    return checkpoint(deduplicated.orderBy(sample_key, "doc_id").limit(limit))
