"""Getting postings into the raw table: scraper CSV to landing files, landing files to rows."""

import logging
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagelens.functions.json_lines import STATUS_LOADED, posting_to_json
from wagelens.operators import ingest
from wagelens.operators.ordering import with_prefix_sum
from wagelens.sources.arrivals import FILES_PER_BATCH, iter_file_batches, list_files
from wagelens.sources.batches import BatchTable
from wagelens.sources.landing import number_lines, scan_landing
from wagelens.sources.raw_table import RawTable
from wagelens.sources.scrapes import REJECTS_SCHEMA, ConvertedScrapes, read_scrapes
from wagelens.workspace import checkpoint

logger = logging.getLogger(__name__)

# Which previously processed files to reload.
ReloadMode = Literal["none", "changed", "all"]

_FILES_TO_LOG = 20
_LINE_SPAN = "last_line - first_line + 1"


def _convert_batch(files: DataFrame, converted: ConvertedScrapes) -> None:
    records = checkpoint(ingest.parse_scrape_records(files))
    is_valid = F.col("problem").isNull()
    lines = records.filter(is_valid).select(
        F.col("scrape_id").alias("file_id"),
        F.col("record_no").alias("line_no"),
        posting_to_json().alias("line_text"),
    )
    rejects = records.filter(~is_valid).select(
        "scrape_id", "record_no", "problem", "rejected_text"
    )
    scrapes = files.select("scrape_id")
    converted.publish(lines, converted.next_batch(), scrapes=scrapes, rejects=rejects)


def convert_scrapes(
    spark: SparkSession,
    scrape_dir: str,
    landing_dir: str,
    rejects_path: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Convert each new scraper CSV file to a landing file with the same id.

    Invalid records are written to ``rejects_path``. Previously converted files are not opened, so
    reruns and restarts are idempotent.
    """
    converted = ConvertedScrapes(spark, landing_dir)
    files = read_scrapes(spark, scrape_dir)
    file_batches = [files]
    if converted.batches():
        processed = converted.read_side_table("scrapes", "scrape_id long")
        new_files = list_files(spark, scrape_dir, "scrape_id").join(
            processed, "scrape_id", "left_anti"
        )
        file_batches = iter_file_batches(files, new_files, "scrape_id", files_per_batch)
    for file_batch in file_batches:
        _convert_batch(file_batch, converted)

    rejects = BatchTable(spark, rejects_path, StructType.fromDDL(REJECTS_SCHEMA))
    for batch_no in sorted(set(converted.batches()) - set(rejects.batches())):
        rejects.publish(
            converted.read_side_table("rejects", REJECTS_SCHEMA, batch_no), batch_no
        )
        reject_count = rejects.read_batches([batch_no]).count()
        logger.info("set %d bad records aside in %s", reject_count, rejects_path)


def _with_posting_ids(lines: DataFrame, files: DataFrame, first_id: int) -> DataFrame:
    """Assign unused posting ids to the lines of ``files``, deterministically across task retries."""
    file_offsets = with_prefix_sum(files, ["file_id"], F.expr(_LINE_SPAN), "offset")
    posting_id = first_id + F.col("offset") + (F.col("line_no") - F.col("first_line"))
    joined_lines = ingest.select_lines_for_files(
        lines, file_offsets, "offset", "first_line", "first_bad_line"
    )
    return joined_lines.withColumn("posting_id", posting_id)


def _build_raw_rows(valid_lines: DataFrame) -> DataFrame:
    loaded_at = F.current_timestamp().alias("loaded_at")
    return ingest.parse_lines(
        valid_lines, ["posting_id", loaded_at, "file_id", "line_no"]
    )


def _log_invalid_files(files: DataFrame) -> None:
    invalid_files = files.filter(F.col("first_bad_line").isNotNull()).orderBy("file_id")
    files_to_log = invalid_files.take(_FILES_TO_LOG)
    for file in files_to_log:
        name = file.path or file.file_id
        logger.warning(
            "file %s %s: line %d is bad", name, file.status, file.first_bad_line
        )
    if len(files_to_log) == _FILES_TO_LOG:
        logger.warning("the raw table's record of handled files lists any further ones")


def load_lines(
    lines: DataFrame,
    raw: RawTable,
    batch_no: int | None = None,
    quarantine: bool = False,
) -> None:
    """Append landing lines to the raw table as one batch and record their source files.

    A file with an invalid line is marked ``failed`` and loads no rows. With ``quarantine`` it is
    marked ``partial`` instead: its valid lines are loaded and its invalid lines are quarantined.
    """
    batch_no = raw.next_batch() if batch_no is None else batch_no
    is_valid_file = F.col("first_bad_line").isNull()
    status = F.when(is_valid_file, "loaded").otherwise(
        "partial" if quarantine else "failed"
    )
    files = checkpoint(
        ingest.validate_files(lines).withColumns(
            {"status": status, "batch_no": F.lit(batch_no).cast("long")}
        )
    )
    should_load = is_valid_file | F.lit(quarantine)
    id_count = files.agg(
        F.sum(F.when(should_load, F.expr(_LINE_SPAN)).otherwise(0))
    ).first()[0]
    if id_count is None:
        logger.info("no landing files to load")
        return

    first_id, free_ids = raw.reserve_ids(id_count)
    accepted = _with_posting_ids(lines, files.filter(should_load), first_id)
    side_tables = {"files": files, "free_ids": free_ids}
    if quarantine:
        validated = ingest.validate_lines(accepted, known_good=is_valid_file)
        is_valid = F.col("status") == STATUS_LOADED
        quarantine_cols = [
            "file_id",
            "line_no",
            "status",
            F.col("line_text").alias("rejected_text"),
        ]
        accepted, side_tables["quarantine"] = (
            validated.filter(is_valid),
            validated.filter(~is_valid)[quarantine_cols],
        )
    raw.publish(_build_raw_rows(accepted), batch_no, **side_tables)
    logger.info("published batch %d of %s", batch_no, raw.path)
    _log_invalid_files(files)


def _find_pending_files(
    landing_dir: str, raw: RawTable, reload: ReloadMode
) -> DataFrame:
    """Return unprocessed files, plus modified files if ``reload`` is ``"changed"``."""
    processed = raw.handled_files()
    landing_files = list_files(raw.spark, landing_dir, "file_id")
    unmatched = checkpoint(
        landing_files.join(
            processed, ["file_id", "file_bytes", "modified_at"], "left_anti"
        )
    )
    new_files = unmatched.join(processed, "file_id", "left_anti")
    changed_files = unmatched.join(
        processed.dropna(subset=["file_bytes"]), "file_id", "left_semi"
    )
    if reload == "changed":
        return new_files.union(changed_files)
    for file in changed_files.orderBy("path").take(_FILES_TO_LOG):
        logger.warning(
            "%s has changed since it was handled; --reload changed loads it", file.path
        )
    return new_files


def load_folder(
    landing_dir: str,
    raw: RawTable,
    quarantine: bool = False,
    reload: ReloadMode = "none",
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Incrementally load a landing folder without opening previously processed files.

    A run can be interrupted and restarted at any point without losing or duplicating a file. A
    processed file whose size or modification time has changed is logged. Set ``reload`` to
    ``"changed"`` to append such files again, or to ``"all"`` to append every file again.
    """
    file_batches = [scan_landing(raw.spark, landing_dir)]
    if reload != "all" and raw.batches():
        pending_files = _find_pending_files(landing_dir, raw, reload)
        file_batches = iter_file_batches(
            file_batches[0], pending_files, "file_id", files_per_batch
        )
    for file_batch in file_batches:
        load_lines(number_lines(file_batch), raw, quarantine=quarantine)
