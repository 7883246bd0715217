"""Match a stream of search requests against a stream of postings to count alerts.

A stream-stream join would need a watermark to evict state, would emit every individual alert, and
would skew the most popular search's state onto one task. Instead, each micro-batch appends the few
required columns from both sides to day-partitioned stores and counts only the alerts produced by
its new rows, reading just the partitions within a week of them.
"""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagelens.operators.search import (
    ALERT_HOURS,
    expand_requests_by_board,
    count_alerts,
    select_searchable_postings,
)
from wagelens.sources.batches import KeyedTable
from wagelens.sources.days import DayPartitionedStore, to_epoch_day
from wagelens.streaming.live_table import LiveTable, StreamTarget, write_batches
from wagelens.workspace import checkpoint

_ALERTS_SCHEMA = (
    "request_id long, alerts long, first_alert_at timestamp, last_alert_at timestamp"
)
_ALERT_DAYS = range(math.ceil(ALERT_HOURS / 24) + 1)


def _collect_epoch_days(df: DataFrame, timestamp_col: str) -> list[int]:
    return df.agg(F.collect_set(to_epoch_day(timestamp_col))).first()[0]


def _process_batch(
    table: KeyedTable, folder: str, arrivals: DataFrame, batch_no: int
) -> None:
    """Count alerts for new searches against all postings and older searches against new ones."""
    arrivals = checkpoint(arrivals)
    postings = arrivals.filter(F.col("posting").isNotNull()).select("posting.*")
    searches = expand_requests_by_board(
        arrivals.filter(F.col("request").isNotNull()).select("request.*")
    )
    search_store = DayPartitionedStore(
        table.spark, f"{folder}/searches", searches.schema, "requested_at"
    )
    posting_store = DayPartitionedStore(
        table.spark, f"{folder}/postings", postings.schema, "loaded_at"
    )
    search_days = _collect_epoch_days(searches, "requested_at")
    posting_days = _collect_epoch_days(postings, "loaded_at")

    existing_searches = search_store.read(search_days, batch_no)
    searches = checkpoint(searches.join(existing_searches, "request_id", "left_anti"))
    search_store.add(searches, batch_no)
    posting_store.add(postings, batch_no)
    if batch_no == 0:
        table.replace(count_alerts(searches, postings), batch_no)
        return

    candidate_postings = posting_store.read(
        (d + n for d in search_days for n in _ALERT_DAYS), batch_no
    )
    candidate_searches = search_store.read(
        (d - n for d in posting_days for n in _ALERT_DAYS), batch_no
    )
    new_alerts = checkpoint(
        count_alerts(searches, postings.union(candidate_postings)).union(
            count_alerts(candidate_searches, postings)
        )
    )
    totals = (
        new_alerts.union(table.read().join(new_alerts, "request_id", "left_semi"))
        .groupBy("request_id")
        .agg(
            F.sum("alerts").alias("alerts"),
            F.min("first_alert_at").alias("first_alert_at"),
            F.max("last_alert_at").alias("last_alert_at"),
        )
    )
    table.upsert(totals, batch_no)


def search_alerts(
    requests_df: DataFrame, raw_df: DataFrame, target: StreamTarget
) -> LiveTable:
    """Maintain the count and time range of matching postings in the week after each request."""
    arrivals = requests_df.select(F.struct("*").alias("request")).unionByName(
        select_searchable_postings(raw_df, "loaded_at").select(
            F.struct("*").alias("posting")
        ),
        allowMissingColumns=True,
    )
    schema = StructType.fromDDL(_ALERTS_SCHEMA)
    table = KeyedTable(raw_df.sparkSession, target.table_path, schema, ["request_id"])
    write_batch = partial(_process_batch, table, target.folder)
    return write_batches(arrivals, table, write_batch, target, "append")
