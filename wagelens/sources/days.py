"""Day-partitioned storage for rows that a stream needs in later micro-batches."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagelens.functions.dates import utc_date
from wagelens.sources.filesystem import StoragePath


def to_epoch_day(timestamp_col: str) -> Column:
    """Return the number of days from 1970-01-01 to a timestamp's UTC date."""
    return F.unix_date(utc_date(timestamp_col))


class DayPartitionedStore:
    """A store whose reads scan only the requested day partitions, however long the stream runs."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, timestamp_col: str
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._time = timestamp_col

    def add(self, df: DataFrame, batch_no: int) -> None:
        """Write a micro-batch idempotently: replaying it does not create duplicates."""
        (
            df.withColumns(
                {"day": to_epoch_day(self._time), "batch_no": F.lit(batch_no)}
            )
            .dropna(subset=["day"])
            .hint("rebalance", "day")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "batch_no")
            .parquet(self._path)
        )

    def read(self, days: Iterable[int], before_batch: int) -> DataFrame:
        """Read the rows for the given epoch days from micro-batches before ``before_batch``."""
        partitions = set(StoragePath(self._spark, self._path).expect_only(r"day=-?\d+"))
        paths = [
            f"{self._path}/{name}"
            for name in partitions & {f"day={day}" for day in days}
        ]
        if not paths:
            return self._spark.createDataFrame([], self._schema).limit(0)
        reader = self._spark.read.schema(self._schema).option("basePath", self._path)
        df = reader.parquet(*paths)
        return df.filter(F.col("batch_no") < before_batch).select(*self._schema.names)
