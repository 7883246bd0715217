"""Loading landing files as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from wagelens.plans.loading import load_lines
from wagelens.sources.arrivals import FILES_PER_BATCH
from wagelens.sources.landing import number_lines, stream_landing
from wagelens.sources.raw_table import RawTable
from wagelens.streaming.live_table import LiveTable, StreamTarget, write_batches


def load_continuously(
    spark: SparkSession,
    landing_dir: str,
    target: StreamTarget,
    files_per_batch: int = FILES_PER_BATCH,
) -> LiveTable:
    """Append the valid lines of each new file to the raw table at ``target.table_path``.

    Invalid lines go to that table's quarantine, so a malformed file cannot fail the stream.
    """
    raw_table = RawTable(spark, target.table_path)

    def load_batch(batch_df: DataFrame, batch_no: int) -> None:
        load_lines(number_lines(batch_df), raw_table, batch_no, quarantine=True)

    lines = stream_landing(spark, landing_dir, files_per_batch)
    return write_batches(lines, raw_table, load_batch, target, "append")
