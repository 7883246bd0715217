"""Streaming sinks that pair a running query with the table it maintains."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wagelens.sources.batches import BatchTable, KeyedTable

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATE_STORE_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamTarget:
    """The output table location, checkpoint location and trigger for a streaming query.

    ``every`` is the trigger interval, such as ``"1 minute"``. If unset, the query processes all
    available input and then stops.
    """

    folder: str
    every: str | None = None

    @property
    def table_path(self) -> str:
        return f"{self.folder}/table"

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        checkpointed_writer = writer.option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        return checkpointed_writer.trigger(**trigger).start()


@dataclass(frozen=True)
class LiveTable:
    """A streaming query and its table. ``read`` returns it as of the last completed micro-batch."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.read()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in this block, unless a provider is set.

    The default provider keeps state on the heap, which is too small for one entry per listing.
    """
    with _STATE_STORE_LOCK:
        is_unset = spark.conf.get(_STATE_STORE_PROVIDER_KEY, None) is None
        if is_unset:
            spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        try:
            yield
        finally:
            if is_unset:
                spark.conf.unset(_STATE_STORE_PROVIDER_KEY)


def append_rows(stream_df: DataFrame, target: StreamTarget) -> LiveTable:
    """Append a stream's rows to a Parquet table exactly once, using Spark's built-in file sink."""
    query = target.start(
        stream_df.writeStream.format("parquet").option("path", target.table_path)
    )
    reader = stream_df.sparkSession.read.schema(stream_df.schema)
    return LiveTable(query, lambda: reader.parquet(target.table_path))


def write_batches(
    stream_df: DataFrame,
    table: BatchTable,
    write_batch: Callable[[DataFrame, int], None],
    target: StreamTarget,
    output_mode: str,
) -> LiveTable:
    """Commit each micro-batch to ``table`` under its own batch number, using ``write_batch``.

    Spark replays a micro-batch if the query stopped before checkpointing it. A batch already
    committed to the table is rerun only to rebuild streaming state, and its output is discarded.
    """

    def write_idempotently(batch_df: DataFrame, batch_no: int) -> None:
        if table.has_batch(batch_no):
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_df, batch_no)

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(
        write_idempotently
    )
    return LiveTable(target.start(writer), table.read)


def upsert_rows(
    agg_df: DataFrame,
    keys: Sequence[str],
    target: StreamTarget,
    remove_where: Column | None = None,
) -> LiveTable:
    """Materialize a streaming aggregation, upserting only the groups that change."""
    table = KeyedTable(agg_df.sparkSession, target.table_path, agg_df.schema, keys)

    def upsert_batch(updates_df: DataFrame, batch_no: int) -> None:
        table.upsert(updates_df, batch_no, remove_where)

    return write_batches(agg_df, table, upsert_batch, target, "update")
