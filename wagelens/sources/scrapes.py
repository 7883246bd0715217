"""The scraper's CSV files, one per search, and the landing files that are made of them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wagelens.sources.arrivals import id_from_path
from wagelens.sources.batches import BatchTable
from wagelens.sources.small_files import write_text_files

REJECTS_SCHEMA = "scrape_id long, record_no int, problem string, rejected_text string"


def read_scrapes(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file as one ``(scrape_id, csv_text)`` row.

    Each file holds the capped result of a single search, so it stays small as the dataset grows.
    Its ID is parsed from a ``scrape_id=<n>`` path segment, falling back to a hash of the path.
    """
    files_df = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    return files_df.select(id_from_path("scrape_id"), F.col("value").alias("csv_text"))


class ConvertedScrapes(BatchTable):
    """The landing subfolder for converted scrapes, readable like any other landing folder.

    Each batch of landing files is committed atomically with its ``scrapes`` (IDs) and ``rejects``
    side tables, so no scrape is converted twice and no file is ever rewritten.
    """

    def __init__(self, spark: SparkSession, landing_dir: str) -> None:
        schema = StructType.fromDDL("file_id long, line_no int, line_text string")
        super().__init__(spark, f"{landing_dir.rstrip('/')}/converted", schema)

    def _write(self, df: DataFrame, folder: str) -> None:
        # Each scrape is already in a single partition, so no shuffle is needed.
        sorted_df = df.sortWithinPartitions("file_id", "line_no")
        write_text_files(sorted_df, folder, "file_id", "line_text")
