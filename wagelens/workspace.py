"""Checkpoints and scratch storage for intermediate results that must survive executor loss.

All data is stored in the shared folder configured by ``spark.checkpoint.dir``.
"""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from wagelens.sources.filesystem import StoragePath

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def _create_temp_folder(spark: SparkSession, parent: str) -> str:
    folder = f"{parent}/wagelens-{uuid.uuid4().hex}"
    StoragePath(spark, folder).create_temporary_folder()
    return folder


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        folder = _create_temp_folder(spark, tempfile.gettempdir())
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to reliable storage, truncating its lineage."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    return _create_temp_folder(spark, get_checkpoint_folder(spark))


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but backed by a Parquet table. Use it in iterative algorithms.

    A checkpoint inherits its plan's size estimate. Joins multiply estimates, so over a few dozen
    iterations they grow to millions of digits and query planning stalls. Reading back from Parquet
    resets the estimate to the actual size.
    """
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a scratch folder for callers that only need the resulting rows."""
    return output_dir.rstrip("/") if output_dir else create_scratch_folder(spark)
