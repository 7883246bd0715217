"""Incremental file discovery: find unprocessed files without opening the processed ones."""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.sources.filesystem import StoragePath
from wagelens.workspace import checkpoint

FILES_PER_BATCH = 10_000


def id_from_path(id_col: str, uri_col: str = "_metadata.file_path") -> Column:
    """Parse the ID from the last ``[part-]<id_col>=<n>`` path segment, or else hash the path."""
    path = F.regexp_replace(uri_col, r"\A[^:/]++:/*+", "")
    parsed_id = F.regexp_extract(path, rf"\A.*/(?:part-)?{id_col}=(-?\d+)", 1).try_cast(
        "long"
    )
    return F.coalesce(parsed_id, F.xxhash64(path)).alias(id_col)


def list_files(spark: SparkSession, directory: str, id_col: str) -> DataFrame:
    """List a directory's files by ID, with total ``file_bytes`` and latest ``modified_at``."""
    files_df = spark.read.format("binaryFile").load(directory, recursiveFileLookup=True)
    return files_df.groupBy(id_from_path(id_col)).agg(
        F.sum("length").alias("file_bytes"),
        F.max("_metadata.file_modification_time").alias("modified_at"),
        F.min("path").alias("path"),
    )


def describe_file(spark: SparkSession, path: str, id_col: str) -> DataFrame:
    """Return the :func:`list_files` row for one file, even an empty file, which scans skip."""
    uri, size, modified_ms = StoragePath(spark, path).describe()
    file_df = spark.range(0, 1, 1, 1).select(
        F.lit(size).cast("long").alias("file_bytes"),
        F.timestamp_millis(F.lit(modified_ms)).alias("modified_at"),
        F.lit(uri).alias("path"),
    )
    return file_df.select(id_from_path(id_col, "path"), "*")


def iter_file_batches(
    scan_df: DataFrame, files_df: DataFrame, id_col: str, batch_size: int
) -> Iterator[DataFrame]:
    """Yield ``scan_df`` filtered to ``files_df``, in batches of about ``batch_size`` files.

    Spark prunes files only on literal predicates, so each batch's IDs are inlined in the filter.
    """
    ids_df = checkpoint(files_df.select(id_col))
    num_batches = math.ceil(ids_df.count() / batch_size)
    for batch_index in range(num_batches):
        id_rows = ids_df.filter(
            F.pmod(F.xxhash64(id_col), F.lit(num_batches)) == batch_index
        ).collect()
        if id_rows:
            yield scan_df.filter(
                f"{id_col} IN ({', '.join(str(row[id_col]) for row in id_rows)})"
            )
