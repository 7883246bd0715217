"""The current listings table, into which new postings are upserted by URL."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from wagelens.operators.listings import merge_listings
from wagelens.schema import POSTING_SCHEMA
from wagelens.sources.batches import KeyedTable

logger = logging.getLogger(__name__)

_LISTINGS_SCHEMA = StructType(
    [
        *POSTING_SCHEMA,
        StructField("seen_at", TimestampType()),
        StructField("outcome", StringType()),
        StructField("merge_no", LongType()),
    ]
)


class CurrentListings:
    """A table with one row per URL, holding its latest posting fields and ``seen_at`` timestamp.

    A merge writes only the affected listings and commits them atomically, so an interrupted merge
    leaves the table readable and unchanged.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = KeyedTable(spark, path, _LISTINGS_SCHEMA, ["job_url"])

    def replace(self, listings: DataFrame) -> None:
        """Overwrite the table with ``listings``."""
        null_merge_cols = {
            "outcome": F.lit(None).cast("string"),
            "merge_no": F.lit(None).cast("long"),
        }
        self._table.replace(
            listings.withColumns(null_merge_cols), self._table.next_batch()
        )

    def merge(self, listings: DataFrame) -> dict[str, int]:
        """Upsert ``listings`` and return the table's row count per outcome."""
        merge_no = self._table.next_batch()
        changes = merge_listings(self._table.read(), listings)
        self._table.upsert(
            changes.withColumn("merge_no", F.lit(merge_no).cast("long")), merge_no
        )
        counts = dict(self.read().groupBy("outcome").count().collect())
        logger.info("merged into %s: %s", self._table.path, counts)
        return counts

    def read(self) -> DataFrame:
        """Return all listings, each with its ``outcome`` from the latest merge."""
        in_latest_merge = F.col("merge_no") == self._table.next_batch() - 1
        outcome = F.when(in_latest_merge, F.col("outcome")).otherwise("untouched")
        return self._table.read().withColumn("outcome", outcome).drop("merge_no")
