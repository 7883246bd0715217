"""Shared helpers and test data for the corpus operator tests."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import sample_dir

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    document key size draw stratum copies target weight label noise rank selected fingerprint repeat
    owner window version lines found findings spans score part host path fit rule verdict
""".split()


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with extra columns that collide with internal names."""
    return with_conflicting_columns(create_df(spark, "doc_id long, text string", rows))


def read_sample_rows(scale_factor: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(
        f"{sample_dir(scale_factor)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values(), strict=True))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate synthetic lowercase text with a few common words and many rare ones."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mir",
        "ten",
        "su",
        "vé",
        "dor",
        "an",
        "ish",
        "pe",
        "ru",
        "nö",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def sort_nulls_first(rows: Iterable[tuple]) -> list[tuple]:
    """Sort nulls first, matching ``tests.support.to_sorted_tuples`` for rows without floats."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


# Synthetic edge cases: null and duplicate ids, duplicate rows, and blank, long or Unicode texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, "one"),
    (9005, "İstanbul ΟΔΟΣ straße e\u0301 \u0301 🙂 中文\u00a0x\u2028y \x00 \x1f\x85z"),
    (9006, generate_text(9006, 40_000)),
    (9007, "x" * 30_000),
    (9008, generate_text(9008)),
    (9008, generate_text(9008)),
    (9009, generate_text(9009)),
    (9009, generate_text(9010)),
    (None, generate_text(9011)),
    (None, None),
    (-(2**63), generate_text(9012)),
    (2**63 - 1, generate_text(9012)),
]
