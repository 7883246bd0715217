"""Helpers for building test inputs and comparing results with reference implementations."""

import datetime as dt
import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from wagelens.schema import INPUT_TABLE_SCHEMAS

START_TIME = dt.datetime(2024, 3, 1, tzinfo=dt.UTC)

# Disable auto-broadcast joins and AQE partition coalescing so small inputs behave like large ones.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def sample_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale_factor}"


def at(days: float = 0, hours: float = 0) -> dt.datetime:
    return START_TIME + dt.timedelta(days=days, hours=hours)


def postings(rows: Iterable[Mapping[str, object]]) -> list[dict]:
    """Build raw postings with IDs from zero, merging ``rows`` over defaults that pass curation."""
    defaults = {
        "loaded_at": START_TIME,
        "site": "indeed",
        "title": "Data Analyst",
        "company": "Acme",
        "location": "San Francisco, CA",
        "job_type": "fulltime",
        "date_posted": "2024-03-01",
        "pay_interval": "yearly",
        "min_amount": 100_000.0,
        "max_amount": 140_000.0,
        "currency": "USD",
        "description": "count things",
    }
    return [
        {"posting_id": posting_id, "job_url": f"job/{posting_id}", **defaults, **row}
        for posting_id, row in enumerate(rows)
    ]


def posting_with_salary(salary: float, **fields: object) -> dict:
    return {"min_amount": float(salary), "max_amount": float(salary), **fields}


def landing_lines(lines_by_file: Mapping[int, Sequence[str]]) -> list[dict]:
    return [
        {
            "file_id": file_id,
            "line_no": line_no,
            "arrived_at": at(file_id),
            "line_text": text,
        }
        for file_id, lines in lines_by_file.items()
        for line_no, text in enumerate(lines, start=1)
    ]


def create_arrow_table(
    table_name: str, rows: Sequence[Mapping[str, object]]
) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(INPUT_TABLE_SCHEMAS[table_name])
    )


def create_input_df(
    spark: SparkSession, table_name: str, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), INPUT_TABLE_SCHEMAS[table_name]
    )


def create_raw_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    return create_input_df(spark, "raw_postings", postings(rows))


def append_parquet_file(
    data_dir: Path, table_name: str, rows: Sequence[Mapping[str, object]]
) -> None:
    """Atomically add a Parquet file to an input table so streams never read a partial write."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(table_name, rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"{len(list(table_dir.iterdir())):04}.parquet"
    )


def write_data_dir(data_dir: Path, **tables: Sequence[Mapping[str, object]]) -> str:
    """Write all input tables, creating empty ones for any omitted from ``tables``."""
    for table_name in INPUT_TABLE_SCHEMAS:
        append_parquet_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def run_duckdb_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_name in INPUT_TABLE_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            file_glob = path / "*.parquet" if path.is_dir() else path
            conn.read_parquet(str(file_glob)).create_view(table_name)
        return pa.table(conn.sql(sql))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def to_sorted_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, with floating-point columns last in the sort key."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    table = table.select(columns) if columns else table
    is_float = [pa.types.is_floating(field.type) for field in table.schema]
    sort_indices = sorted(range(len(is_float)), key=is_float.__getitem__)
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _type_names(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {format_type(data_type.value_type)}"
        return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)

    return [(field.name, format_type(field.type)) for field in table.schema]


def assert_same_rows(actual: Sequence[tuple], expected: Sequence[tuple]) -> None:
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``df`` has the same schema and rows as the DuckDB result, ignoring row order."""
    actual = df.toArrow()
    expected = run_duckdb_sql(sql, data_dir)
    assert _type_names(actual) == _type_names(expected)
    assert_same_rows(to_sorted_tuples(actual), to_sorted_tuples(expected))
