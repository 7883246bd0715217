"""Full and incremental (per load date) refreshes of the curated table."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from wagelens.functions.dates import utc_date
from wagelens.operators.curation import STANDARD_RULES, CurationRules, curate
from wagelens.schema import CURATED_POSTINGS_SCHEMA
from wagelens.sources.batches import KeyedTable
from wagelens.sources.filesystem import StoragePath
from wagelens.sources.tables import replace_table
from wagelens.workspace import checkpoint

logger = logging.getLogger(__name__)

_CURATED_BY_DAY_SCHEMA = StructType(
    [*CURATED_POSTINGS_SCHEMA, StructField("load_date", DateType())]
)


def rebuild_curated(
    raw: DataFrame, path: str, rules: CurationRules = STANDARD_RULES
) -> DataFrame:
    """Overwrite the curated table and return its rows."""
    return replace_table(curate(raw, rules), path)


def curate_changed_days(
    raw: DataFrame, path: str, rules: CurationRules = STANDARD_RULES
) -> list[dt.date]:
    """Overwrite the stale ``load_date`` partitions of the curated table and return their dates.

    A partition's fingerprint is the count and checksum of its raw posting ids, which reads only two
    narrow columns and also detects late-arriving rows. Fingerprints are saved after the partitions
    are written, so retrying an interrupted run simply overwrites the same partitions again.
    New ``rules`` apply only to overwritten partitions; for a full backfill, use a new path.
    """
    StoragePath(raw.sparkSession, path).expect_only("load_date=.*")
    fingerprints = checkpoint(
        raw.groupBy(utc_date("loaded_at").alias("load_date")).agg(
            F.count("*").alias("postings"),
            F.bit_xor(F.xxhash64("posting_id")).alias("checksum"),
        )
    )
    progress = KeyedTable(
        raw.sparkSession, f"{path}/_progress", fingerprints.schema, ["load_date"]
    )
    stale_partitions = fingerprints.join(
        progress.read(), fingerprints.columns, "left_anti"
    )
    changed_dates = sorted(row.load_date for row in stale_partitions.collect())
    if changed_dates:
        # Parquet predicate pushdown works on the timestamp, but not on the date derived from it.
        since = F.timestamp_seconds(
            F.unix_date(F.lit(changed_dates[0])).cast("long") * 24 * 60 * 60
        )
        rows = raw.filter(
            (F.col("loaded_at") >= since) & utc_date("loaded_at").isin(changed_dates)
        )
        (
            curate(rows, rules, keep=[utc_date("loaded_at").alias("load_date")])
            .hint("rebalance", "load_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("load_date")
            .parquet(path)
        )
    if changed_dates or not progress.batches():
        progress.replace(fingerprints, progress.next_batch())
    logger.info("replaced %d days of %s", len(changed_dates), path)
    return changed_dates


def read_curated_by_day(spark: SparkSession, path: str) -> DataFrame:
    """Read a partitioned table written by :func:`curate_changed_days`."""
    return spark.read.schema(_CURATED_BY_DAY_SCHEMA).parquet(path)


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """Read an existing curated table, whether unpartitioned or partitioned by load date.

    Raises ``FileNotFoundError`` instead of returning an empty table if no curation has completed.
    """
    table_path = StoragePath(spark, path)
    content_glob = StoragePath(spark, path + "/{[^_.]*,_progress}")
    if not (table_path.exists() and (table_path.is_file() or content_glob.has_match())):
        raise FileNotFoundError(f"there is no curated table in {path}")
    return (
        spark.read.schema(CURATED_POSTINGS_SCHEMA)
        .parquet(path)
        .select(*CURATED_POSTINGS_SCHEMA.names)
    )
