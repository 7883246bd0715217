r"""CSV exports that round-trip losslessly.

Files have a header, quoted fields and backslash escapes. Null is written as ``\N`` to distinguish
it from the empty string. Strings that look like the null marker get an extra leading backslash.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from wagelens.sources.filesystem import StoragePath

_CSV_OPTIONS = {
    "header": "true",
    "escape": "\\",
    "nullValue": "\\N",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Quoted line breaks make a file unsplittable, so cap each file at a size suitable for one task.
_RECORDS_PER_FILE = 200_000


def _replace_in_text(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    string_columns = [
        field.name for field in df.schema if field.dataType == StringType()
    ]
    return df.withColumns(
        {
            name: F.when(
                F.col(name).endswith("\\N"),
                F.regexp_replace(name, pattern, replacement),
            ).otherwise(F.col(name))
            for name in string_columns
        }
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite the CSV export at ``path`` with ``df``."""
    StoragePath(df.sparkSession, path).expect_only(r"part-.*\.csv")
    escaped_df = _replace_in_text(df, r"\A(\\++N)\z", r"\\$1")
    writer = escaped_df.write.mode("overwrite").options(**_CSV_OPTIONS)
    writer.options(quoteAll=True, maxRecordsPerFile=_RECORDS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV export with the given schema, failing on any malformed record."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    escaped_df = reader.options(multiLine=True, mode="FAILFAST").csv(path)
    return _replace_in_text(escaped_df, r"\A\\(\\++N)\z", "$1")
