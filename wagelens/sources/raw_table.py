"""Append-only table of raw postings."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wagelens.functions.dates import utc_month
from wagelens.schema import RAW_POSTINGS_SCHEMA
from wagelens.sources.batches import BatchTable
from wagelens.sources.filesystem import StoragePath
from wagelens.workspace import checkpoint

_ROW_SCHEMA = StructType(
    [
        *RAW_POSTINGS_SCHEMA,
        StructField("file_id", LongType()),
        StructField("line_no", LongType()),
    ]
)
_PARTITIONED_ROW_SCHEMA = StructType(
    [*_ROW_SCHEMA, StructField("batch_no", StringType())]
)
_FILE_LOG_SCHEMA = (
    "file_id long, batch_no long, status string, line_count long, first_bad_line long, "
    "path string, file_bytes long, modified_at timestamp"
)
_QUARANTINE_SCHEMA = "file_id long, line_no long, status string, rejected_text string"
_ID_RANGE_SCHEMA = "first long, last long"
_MAX_ID = 2**63 - 1


class _Compaction(NamedTuple):
    """A compacted partition with one month's rows from all loads through ``last_load``."""

    last_load: int
    month: int
    edition: int

    @property
    def label(self) -> str:
        return "_".join(map(str, self))


def _get_latest_compactions(labels: list[str]) -> dict[int, _Compaction]:
    compactions = (
        _Compaction(*map(int, label.split("_")))
        for label in labels
        if not label.isdigit()
    )
    return {compaction.month: compaction for compaction in sorted(compactions)}


def is_from_compacted_file() -> Column:
    """Return whether a scanned row was rewritten from another file by compaction."""
    return F.col("_metadata.file_path").rlike(r"/batch_no=\d+_[^/]*/[^/]*\z")


class RawTable(BatchTable):
    """Raw postings, with one row per ingested record and its source file and line number.

    Each load is one batch. Its postings, file log and quarantined lines are committed atomically,
    so they are always consistent.

    Compaction adds partitions named ``batch_no=<last load>_<yyyymm>_<edition>``. The name identifies
    the rows being replaced, so the rename that commits the partition also supersedes them. It does
    not consume a batch number that a load or stream depends on.
    """

    _LABEL = r"\d+(_-?\d+_\d+)?"

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, _ROW_SCHEMA)
        self.superseded_path = f"{self.path}/_superseded"

    def is_compacted(self) -> bool:
        """Return whether any month has been compacted."""
        return StoragePath(self.spark, self._folder("*_*")).has_match()

    def read(self) -> DataFrame:
        """Read each posting once, even while superseded files coexist with compacted ones."""
        if not self.is_compacted():
            return super().read()
        return self.located_rows().filter("is_current").select(*self.schema.names)

    def located_rows(self) -> DataFrame:
        """Return all stored rows with ``month``, ``folder``, ``file_name`` and ``last_load``.

        ``is_current`` is false for rows superseded by a newer compaction.
        """
        labels = self._labels()
        if labels:
            reader = self.spark.read.schema(_PARTITIONED_ROW_SCHEMA).option(
                "basePath", self.path
            )
            df = reader.parquet(*map(self._folder, labels)).select(
                "*", "_metadata.file_name"
            )
        else:
            df = self._scan([], _PARTITIONED_ROW_SCHEMA).withColumn(
                "file_name", F.lit("")
            )
        batch_label = F.col("batch_no")
        month = utc_month("loaded_at")
        last_load = F.substring_index(batch_label, "_", 1).cast("long")
        compactions = _get_latest_compactions(labels).values()
        latest_label = F.map_from_arrays(
            F.lit([compaction.month for compaction in compactions]).cast("array<int>"),
            F.lit([compaction.label for compaction in compactions]).cast(
                "array<string>"
            ),
        )[month]
        is_after_compaction = last_load > F.substring_index(latest_label, "_", 1).cast(
            "long"
        )
        is_current = (
            latest_label.isNull() | (batch_label == latest_label) | is_after_compaction
        )
        metadata_cols = {
            "month": month,
            "last_load": last_load,
            "is_current": is_current,
        }
        return df.withColumns(metadata_cols).withColumnRenamed("batch_no", "folder")

    def replace_month(self, month: int, df: DataFrame) -> None:
        """Atomically replace all rows loaded so far in ``month`` with ``df``."""
        previous = _get_latest_compactions(self._labels()).get(month)
        compaction = _Compaction(
            self.next_batch() - 1, month, previous.edition + 1 if previous else 0
        )
        self._commit(self._stage(df, {}), compaction.label)

    def retire_superseded(self) -> int:
        """Move files with no current rows to ``superseded_path`` and return the number moved."""
        by_file = self.located_rows().groupBy("folder", "file_name")
        superseded = by_file.agg(F.bool_or("is_current").alias("in_use")).filter(
            ~F.col("in_use")
        )
        superseded = checkpoint(superseded)
        for file in superseded.toLocalIterator():
            archive_dir = f"{self.superseded_path}/{file.folder}"
            StoragePath(self.spark, archive_dir).create_folder()
            source_path = StoragePath(
                self.spark, f"{self._folder(file.folder)}/{file.file_name}"
            )
            source_path.rename_to(
                StoragePath(self.spark, f"{archive_dir}/{file.file_name}")
            )
        return superseded.count()

    def record_empty_file(self, file_df: DataFrame, batch_no: int) -> None:
        """Commit a batch with no postings that logs an empty file as failed."""
        log_values = {"batch_no": batch_no, "status": "failed", "line_count": 0}
        log_df = file_df.withColumns(
            {name: F.lit(value) for name, value in log_values.items()}
        )
        self.publish(
            self.read_batches([]),
            batch_no,
            files=log_df.to(StructType.fromDDL(_FILE_LOG_SCHEMA)),
        )

    def handled_files(self) -> DataFrame:
        """Return the file log, with one row per processed file per load, accepted or not."""
        return self.read_side_table("files", _FILE_LOG_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the invalid lines quarantined during loads."""
        return self.read_side_table("quarantine", _QUARANTINE_SCHEMA)

    def audit(self) -> DataFrame:
        """Return the file log with each file's stored row count as ``raw_rows``."""
        row_counts = self.read().groupBy("file_id").agg(F.count("*").alias("raw_rows"))
        return (
            self.handled_files()
            .join(row_counts, "file_id", "left")
            .fillna(0, ["raw_rows"])
        )

    def reserve_ids(self, count: int) -> tuple[int, DataFrame]:
        """Return the first of ``count`` consecutive unused IDs and the remaining free range.

        Committing that range as the ``free_ids`` side table lets the next load skip the search.
        """
        batches = self.batches()
        free_range = (
            batches
            and self.read_side_table("free_ids", _ID_RANGE_SCHEMA, batches[-1]).first()
        )
        first, last = (
            free_range
            if free_range and free_range.last - free_range.first >= count
            else self._find_ids(count)
        )
        remaining_df = self.spark.range(0, 1, 1, 1).select(
            F.lit(first + count), F.lit(last)
        )
        return first, remaining_df.toDF("first", "last").to(
            StructType.fromDDL(_ID_RANGE_SCHEMA)
        )

    def _find_ids(self, count: int) -> tuple[int, int]:
        """Return the free range above the highest used ID or, if too small, the widest gap."""
        id_blocks = (
            self.read()
            .dropna(subset=["posting_id"])
            .groupBy(F.shiftright("posting_id", 48))
        )
        bounds = [
            F.min("posting_id").alias("least"),
            F.max("posting_id").alias("greatest"),
        ]
        used_ranges = sorted(id_blocks.agg(*bounds).collect())
        if not used_ranges:
            return 0, _MAX_ID
        gap_starts = [-_MAX_ID, *(block.greatest + 1 for block in used_ranges)]
        gap_ends = [*(block.least - 1 for block in used_ranges), _MAX_ID]
        gaps = [
            gap
            for gap in zip(gap_starts, gap_ends, strict=True)
            if gap[1] - gap[0] >= count
        ]
        if not gaps:
            raise ValueError(
                f"{self.path} has no room for {count} more posting ids in a row"
            )
        return max(gaps, key=lambda gap: (gap[1] == _MAX_ID, gap[1] - gap[0]))
