"""Read and write plain Parquet tables."""

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wagelens.operators.curation import cast_posting_fields
from wagelens.schema import INPUT_TABLE_SCHEMAS
from wagelens.sources.filesystem import StoragePath
from wagelens.sources.raw_table import RawTable, is_from_compacted_file

# By default, a file stream ignores files more than a week older than the newest one.
LATE_FILE_OPTIONS = {"maxFileAge": "36500d"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or a folder, with its declared schema."""
    return spark.read.schema(INPUT_TABLE_SCHEMAS[name]).parquet(
        f"{data_dir}/{name}.parquet"
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = 10_000,
    accept_compacted: bool = False,
) -> DataFrame:
    """Read an input table as a stream, processing existing files and then new ones.

    Compacted files look like new data, so the stream fails on them to avoid double-counting
    postings. A stream first started after the table's last compaction can set ``accept_compacted``.
    """
    path = f"{data_dir}/{name}.parquet"
    if StoragePath(spark, path).is_file():
        # A file stream accepts a folder or a glob pattern, but not a path to a single file.
        path = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(INPUT_TABLE_SCHEMAS[name]).options(
        **LATE_FILE_OPTIONS
    )
    df = reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    compaction_check = F.assert_true(
        ~is_from_compacted_file(), f"{name} was compacted; its rows may not be new"
    )
    return df if accept_compacted else df.filter(compaction_check.isNull())


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read raw postings from any Parquet table that has ``posting_id`` and ``loaded_at``."""
    table = RawTable(spark, path)
    df = table.read() if table.is_compacted() else spark.read.parquet(path)
    return cast_posting_fields(df, keep=["posting_id", "loaded_at"])


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the data read back from it.

    The new version is fully written before being renamed into place, so a failed write leaves the
    old version intact. The old version is archived in the sibling folder ``_<name>.editions``.
    """
    spark = df.sparkSession
    table_path = StoragePath(spark, path)
    if table_path.expect_only(r"part-.*\.parquet"):
        parent, name = posixpath.split(path.rstrip("/"))
        version_path = posixpath.join(parent, f"_{name}.editions", uuid.uuid4().hex)
        df.write.parquet(f"{version_path}.new")
        table_path.rename_to(StoragePath(spark, f"{version_path}.old"))
        StoragePath(spark, f"{version_path}.new").rename_to(table_path)
    else:
        df.write.mode("append").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
