"""Compaction of the small files that repeated loads create in the raw table."""

import logging
import math

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from wagelens.sources.raw_table import RawTable

logger = logging.getLogger(__name__)

ROWS_PER_FILE = 100_000


def summarize_monthly_layout(raw: RawTable) -> DataFrame:
    """Count postings and files per UTC load ``month``, and flag months that share a file."""
    file_stats = (
        raw.located_rows()
        .filter("is_current")
        .groupBy("folder", "file_name", "month", "last_load")
        .agg(F.count("*").alias("postings"))
        .withColumn(
            "months", F.count("*").over(Window.partitionBy("folder", "file_name"))
        )
    )
    return file_stats.groupBy("month").agg(
        F.sum("postings").alias("postings"),
        F.count("*").cast("int").alias("files"),
        (F.max("months") > 1).alias("shares_files"),
        F.min("last_load").alias("from_load"),
        F.max("last_load").alias("to_load"),
    )


def _repartition_month(raw: RawTable, layout: Row, rows_per_file: int) -> DataFrame:
    """Range-partition a month's rows evenly in load order, scanning only the loads that span it."""
    in_load_range = F.col("last_load").between(layout.from_load, layout.to_load)
    rows = (
        raw.located_rows()
        .filter(in_load_range & (F.col("month") == layout.month))
        .filter("is_current")
    )
    sort_cols = ["loaded_at", "posting_id"]
    num_partitions = math.ceil(layout.postings / rows_per_file)
    return (
        rows[raw.schema.names]
        .repartitionByRange(num_partitions, *sort_cols)
        .sortWithinPartitions(*sort_cols)
    )


def compact(raw: RawTable, rows_per_file: int = ROWS_PER_FILE) -> list[int]:
    """Compact each load month into the fewest files needed; return the rewritten months as yyyymm.

    Each month is committed separately, so an interrupted run keeps its progress and readers always
    see each posting exactly once. Months that are already compact are skipped.

    Replaced files are moved to the table's ``_superseded`` folder. They are not deleted because
    other jobs wrote them; apply your own retention policy to that folder.
    """
    if rows_per_file < 1:
        raise ValueError("rows_per_file must be at least 1")
    is_fragmented = F.col("files") > F.ceil(F.col("postings") / rows_per_file)
    pending = (
        summarize_monthly_layout(raw)
        .filter(is_fragmented | F.col("shares_files"))
        .dropna(subset=["month"])
    )
    layouts = sorted(pending.collect())
    for layout in layouts:
        raw.replace_month(layout.month, _repartition_month(raw, layout, rows_per_file))
        logger.info("merged the %d files of month %d", layout.files, layout.month)
    if superseded_count := raw.retire_superseded():
        logger.info(
            "%d files in %s are no longer needed", superseded_count, raw.superseded_path
        )
    return [layout.month for layout in layouts]
