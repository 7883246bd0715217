"""Read and write landing folders, which hold JSON Lines files awaiting ingestion.

A file's ID is parsed from a ``file_id=<n>`` path segment, falling back to a hash of the path. A
large file may be split into sections named ``file_id=<n>-from-<line>``, whose lines can be numbered
independently. Multiple part files in one such folder are ordered by name and must be read together.
Streaming requires one part file per folder, since any two files may be in different micro-batches.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wagelens.operators.distribution import join_summary, get_shuffle_partitions
from wagelens.sources.arrivals import FILES_PER_BATCH, id_from_path
from wagelens.sources.small_files import write_text_files
from wagelens.sources.tables import LATE_FILE_OPTIONS
from wagelens.workspace import checkpoint

LINES_PER_SECTION = 100_000
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    path = F.col("_metadata.file_path")
    parsed_start = F.regexp_extract(
        path, r"\A.*/(?:part-)?file_id=-?\d+(?:-from-(-?\d+))?", 1
    )
    return text_df.select(
        id_from_path("file_id"),
        F.coalesce(parsed_start.try_cast("long"), F.lit(1)).alias("section_start"),
        path.alias("path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("_metadata.file_size").alias("part_bytes"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("value").alias("line_text"),
    )


def number_lines(scanned_df: DataFrame) -> DataFrame:
    """Assign ``line_no`` to freshly scanned lines without shuffling them.

    Large files are read in blocks by multiple tasks. A line's number is its offset within its block
    plus the line count of all preceding blocks. Checkpointing keeps those offsets stable and
    guarantees that validation and loading see the same lines.
    """
    lines = checkpoint(
        scanned_df.withColumn("scan_no", F.monotonically_increasing_id())
    )
    block_keys = ["file_id", "section_start", "path", "part_bytes", "block_start"]
    running_window = Window.partitionBy("file_id", "section_start").orderBy(
        "path", "block_start"
    )
    first_line = F.col("section_start") + (
        F.sum("lines").over(running_window) - F.col("lines")
    )
    part_bytes = F.when(F.col("block_start") == 0, F.col("part_bytes"))
    block_stats = (
        lines.groupBy(*block_keys)
        .agg(F.count("*").alias("lines"), F.min("scan_no").alias("first_scan_no"))
        .withColumn("file_bytes", F.sum(part_bytes).over(Window.partitionBy("file_id")))
        .withColumn("first_line", first_line)
    )
    joined_df = join_summary(
        lines, block_stats, block_keys, "lines", spread_by="scan_no"
    )
    line_no = (F.col("first_line") + (F.col("scan_no") - F.col("first_scan_no"))).alias(
        "line_no"
    )
    return joined_df.select(
        "file_id", line_no, "arrived_at", "line_text", "path", "file_bytes"
    )


def scan_landing(spark: SparkSession, path: str) -> DataFrame:
    """Read a landing folder or a single file as unnumbered lines with source file metadata."""
    return _with_file_metadata(spark.read.options(**_TEXT_OPTIONS).text(path))


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Read a landing folder or a single file as numbered lines."""
    return number_lines(scan_landing(spark, path))


def stream_landing(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read a landing folder as a stream. Pass each micro-batch to :func:`number_lines`."""
    reader = spark.readStream.options(**_TEXT_OPTIONS, **LATE_FILE_OPTIONS)
    return _with_file_metadata(
        reader.option("maxFilesPerTrigger", files_per_batch).text(folder)
    )


def section_start(lines_per_section: int = LINES_PER_SECTION) -> Column:
    """Return the first line number of the section containing ``line_no``."""
    return F.col("line_no") - F.pmod(F.col("line_no") - 1, F.lit(lines_per_section))


def write_landing(
    lines: DataFrame, folder: str, lines_per_section: int = LINES_PER_SECTION
) -> None:
    """Write ``line_text`` to a landing folder in ``line_no`` order. Each ``file_id`` must be new."""
    start_line = section_start(lines_per_section)
    section_id = F.concat_ws("-from-", "file_id", F.when(start_line != 1, start_line))
    # Write cost scales with file count, not size, so AQE must not coalesce these partitions.
    sorted_df = (
        lines.withColumn("file_id", section_id)
        .repartition(get_shuffle_partitions(lines.sparkSession), "file_id")
        .sortWithinPartitions("file_id", "line_no")
    )
    write_text_files(sorted_df, folder, "file_id", "line_text")
