"""Write large numbers of small text files, one per value of a key column."""

import os
import uuid
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.sources.filesystem import StoragePath


def write_text_files(
    df: DataFrame, folder: str, key_col: str, text_col: str, line_sep: str = "\n"
) -> None:
    """Add one file per key and partition to ``folder``. Partitions must be sorted by ``key_col``.

    Spark's writer creates a folder per key, and every later file listing launches a task per
    folder. To avoid this on a mounted file system, which all executors must share, tasks write
    ``part-<key_col>=<value>.<task>.txt`` files to one staging folder, committed by a single rename.
    """
    spark = df.sparkSession
    write_id = uuid.uuid4().hex
    staging_path = StoragePath(spark, f"{folder}/_{write_id}")
    mounted_dir = staging_path.mounted_path()
    if mounted_dir is None:
        writer = df.select(key_col, text_col).write.mode("append").partitionBy(key_col)
        writer.text(folder, lineSep=line_sep)
        return

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        sep_bytes = line_sep.encode()
        partition_id = TaskContext.get().partitionId()
        file_count = 0
        for key, group in groupby(rows, lambda row: row[0].as_py()):
            # Write to a hidden temp file so that task retries leave no partial or duplicate files.
            temp_path = f"{mounted_dir}/.{uuid.uuid4().hex}"
            with open(temp_path, "wb") as file:
                file.writelines(
                    (content.as_py() or b"") + sep_bytes for _, content in group
                )
            os.replace(
                temp_path, f"{mounted_dir}/part-{key_col}={key}.{partition_id:05}.txt"
            )
            file_count += 1
        yield pa.record_batch({"files": [file_count]})

    staging_path.create_folder()
    encoded_df = df.select(
        F.url_encode(F.col(key_col).cast("string")), F.col(text_col).cast("binary")
    )
    encoded_df.mapInArrow(write_partition, "files long").agg(F.sum("files")).collect()
    staging_path.rename_to(StoragePath(spark, f"{folder}/{write_id}"))
