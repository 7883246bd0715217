"""Ingestion of a feed that delivers postings by overwriting a single file."""

import logging
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagelens.plans.curating import read_curated, rebuild_curated
from wagelens.plans.loading import load_lines
from wagelens.schema import SALARY
from wagelens.sources.arrivals import describe_file
from wagelens.sources.filesystem import StoragePath
from wagelens.sources.landing import read_landing
from wagelens.sources.raw_table import RawTable
from wagelens.workspace import checkpoint

logger = logging.getLogger(__name__)

DELIVERY_FILE_NAME = "jobs.json"

Outcome = Literal["loaded", "failed", "unchanged"]


def _get_load_history(raw: RawTable, file_metadata: DataFrame) -> DataFrame:
    """Return the raw table's load records for a file, latest first."""
    records = raw.handled_files().join(file_metadata, "file_id", "left_semi")
    return records.orderBy(F.desc("batch_no"))


def _is_processed(raw: RawTable, file_metadata: DataFrame) -> bool:
    latest_load = _get_load_history(raw, file_metadata).limit(1)
    return not latest_load.join(
        file_metadata, ["file_bytes", "modified_at"], "left_semi"
    ).isEmpty()


def _append_delivery(raw: RawTable, path: str, file_metadata: DataFrame) -> Outcome:
    batch_no = raw.next_batch()
    load_lines(read_landing(raw.spark, path), raw, batch_no)
    if not raw.has_batch(batch_no):
        logger.warning("file %s failed: it is empty", path)
        raw.record_empty_file(file_metadata, batch_no)
    return _get_load_history(raw, file_metadata).first().status


def _rebuild_curated_if_stale(
    raw: RawTable, file_metadata: DataFrame, curated_path: str
) -> None:
    """Rebuild the curated table unless it has the marker file for the last successful load."""
    last_success = (
        _get_load_history(raw, file_metadata)
        .filter(F.col("status") == "loaded")
        .first()
    )
    if last_success is None:
        return
    marker = StoragePath(
        raw.spark, f"{curated_path}/_THROUGH_BATCH_{last_success.batch_no}"
    )
    if not marker.exists():
        rebuild_curated(raw.read(), curated_path)
        marker.write_text("")


def ingest_delivery(
    landing_dir: str, raw: RawTable, curated_path: str, name: str = DELIVERY_FILE_NAME
) -> Outcome:
    """Append the file ``name`` if it is new or has changed, and refresh the curated table.

    Changes are detected from the size and modification time recorded in the raw table. A file that
    is empty or has an invalid line is marked failed, adds no rows and does not block later ones.
    If a run stops between loading and curating, the next run curates without reloading.
    """
    path = f"{landing_dir.rstrip('/')}/{name}"
    file_metadata = describe_file(raw.spark, path, "file_id")
    if _is_processed(raw, file_metadata):
        outcome = "unchanged"
        logger.info("%s is unchanged", path)
    else:
        outcome = _append_delivery(raw, path, file_metadata)
        logger.info("%s is a new delivery: %s", path, outcome)
    _rebuild_curated_if_stale(raw, file_metadata, curated_path)
    return outcome


def summarize_tables(raw: RawTable, curated_path: str) -> DataFrame:
    """Return a one-row snapshot of both tables' row counts, distinct listings and mean salary."""
    rows = raw.read().select(F.lit(True), "job_url", F.lit(None).cast("double"))
    if StoragePath(raw.spark, curated_path).exists():
        curated = read_curated(raw.spark, curated_path)
        rows = rows.union(curated.select(F.lit(False), F.lit(None), SALARY))
    totals = rows.toDF("is_raw", "job_url", SALARY).agg(
        F.count_if("is_raw").alias("raw_rows"),
        F.count_distinct("job_url").alias("listings"),
        F.count_if(~F.col("is_raw")).alias("curated_rows"),
        F.avg(SALARY).alias("average_salary"),
    )
    return checkpoint(totals)
