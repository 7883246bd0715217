"""Parquet tables with atomic batch commits.

Each batch is written to a hidden staging directory and committed by renaming it to
``batch_no=<n>``. Readers never see a partial batch, a failed job leaves the table unchanged, and a
restarted job can check whether its batch is already committed. This requires a single writer per
table and atomic directory renames, which Structured Streaming checkpoints also require.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from wagelens.sources.filesystem import StoragePath

_BATCH_PREFIX = "batch_no="


class BatchTable:
    """An append-only table. Any Parquet reader pointed at ``path`` sees its committed rows.

    A batch may include side tables, such as lineage metadata. They are committed by the same
    rename and are hidden from readers of the main table.
    """

    _LABEL = r"\d+"

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def batches(self) -> list[int]:
        """Return the committed batch numbers in ascending order."""
        return sorted(int(label) for label in self._labels() if label.isdigit())

    def has_batch(self, batch_no: int) -> bool:
        return StoragePath(self.spark, self._folder(batch_no)).exists()

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def publish(self, rows: DataFrame, batch_no: int, **side_tables: DataFrame) -> None:
        """Atomically append ``rows`` and their side tables as one batch."""
        self._commit(self._stage(rows, side_tables), batch_no)

    def read(self) -> DataFrame:
        """Read the currently committed rows. Later batches do not affect the returned DataFrame."""
        return self.read_batches(self.batches())

    def read_batches(self, batch_numbers: Sequence[int]) -> DataFrame:
        """Read the rows written by the given batches."""
        return self._scan(
            [self._folder(batch_no) for batch_no in batch_numbers], self.schema
        )

    def read_side_table(
        self, name: str, schema: StructType | str, batch_no: int | str = "*"
    ) -> DataFrame:
        """Read a side table from one batch or, by default, from all batches that include it."""
        pattern = f"{self._folder(batch_no)}/_side/{name}"
        return self._scan(
            [pattern] if StoragePath(self.spark, pattern).has_match() else [], schema
        )

    def _labels(self) -> list[str]:
        names = StoragePath(self.spark, self.path).expect_only(
            f"{_BATCH_PREFIX}({self._LABEL})"
        )
        return [name.removeprefix(_BATCH_PREFIX) for name in names]

    def _folder(self, batch_no: int | str) -> str:
        return f"{self.path}/{_BATCH_PREFIX}{batch_no}"

    def _scan(self, paths: Sequence[str], schema: StructType | str) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(self, rows: DataFrame, path: str) -> None:
        rows.write.parquet(path)

    def _stage(self, rows: DataFrame, side_tables: dict[str, DataFrame]) -> str:
        staging_path = f"{self.path}/_staged/{uuid.uuid4().hex}"
        self._write(rows, staging_path)
        for name, side_df in side_tables.items():
            side_df.write.parquet(f"{staging_path}/_side/{name}")
        return staging_path

    def _commit(self, staging_path: str, batch_no: int | str) -> None:
        StoragePath(self.spark, staging_path).rename_to(
            StoragePath(self.spark, self._folder(batch_no))
        )


class KeyedTable(BatchTable):
    """A merge-on-read table with one row per non-null key: a snapshot plus subsequent upserts.

    An upsert writes only the changed rows, so its cost scales with the change rather than the table
    size. After ``max_upserts`` upserts, the next one compacts the table into a new snapshot, which
    limits read amplification.

    Batches older than the latest snapshot are never read again. Those written by this instance are
    deleted once ``kept_snapshots`` newer snapshots exist, giving in-flight readers time to finish.
    """

    _SNAPSHOT_MARK = "_SNAPSHOT"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        max_upserts: int = 16,
        kept_snapshots: int = 2,
    ) -> None:
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.max_upserts = max_upserts
        self.kept_snapshots = max(kept_snapshots, 1)
        # Batch numbers written by this instance, grouped by snapshot.
        self._written: list[list[int]] = [[]]

    def replace(self, rows: DataFrame, batch_no: int) -> None:
        """Overwrite the table with ``rows`` as a new snapshot."""
        staging_path = self._stage(rows.select(*self.schema.names), {})
        StoragePath(self.spark, f"{staging_path}/{self._SNAPSHOT_MARK}").write_text("")
        self._commit(staging_path, batch_no)
        self._written.append([batch_no])
        while len(self._written) > self.kept_snapshots:
            for expired_batch_no in self._written.pop(0):
                StoragePath(self.spark, self._folder(expired_batch_no)).remove_folder()

    def upsert(
        self, rows: DataFrame, batch_no: int, delete_condition: Column | None = None
    ) -> None:
        """Insert or update one row per key. Rows matching ``delete_condition`` delete their key."""
        changes_df = rows.select(
            *self.schema.names,
            F.lit(batch_no).cast("long").alias("changed_in"),
            (F.lit(False) if delete_condition is None else delete_condition).alias(
                "is_removed"
            ),
        )
        live_batches = self._live_batches()
        if not live_batches:
            self.replace(changes_df.filter(~F.col("is_removed")), batch_no)
        elif len(live_batches) > self.max_upserts:
            self.replace(self._apply(self.read(), changes_df), batch_no)
        else:
            self.publish(changes_df, batch_no)
            self._written[-1].append(batch_no)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        live_batches = self._live_batches()
        snapshot_df = self.read_batches(live_batches[:1])
        if len(live_batches) < 2:
            return snapshot_df
        cdc_fields = [
            StructField("changed_in", LongType()),
            StructField("is_removed", BooleanType()),
        ]
        upsert_paths = [self._folder(batch_no) for batch_no in live_batches[1:]]
        changes_df = self._scan(upsert_paths, StructType([*self.schema, *cdc_fields]))
        latest_df = changes_df.groupBy(*self.keys).agg(
            F.max_by(F.struct("*"), "changed_in").alias("row")
        )
        return self._apply(snapshot_df, latest_df.select("row.*"))

    def _live_batches(self) -> list[int]:
        """Return the batch numbers of the latest snapshot and all later batches."""
        batch_numbers = self.batches()
        for start in reversed(range(len(batch_numbers))):
            marker_path = f"{self._folder(batch_numbers[start])}/{self._SNAPSHOT_MARK}"
            if StoragePath(self.spark, marker_path).exists():
                return batch_numbers[start:]
        return []

    def _apply(self, rows: DataFrame, changes_df: DataFrame) -> DataFrame:
        unchanged_df = rows.join(changes_df, self.keys, "left_anti").select(
            *self.schema.names
        )
        return unchanged_df.union(
            changes_df.filter(~F.col("is_removed")).select(*self.schema.names)
        )
