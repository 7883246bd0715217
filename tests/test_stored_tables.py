"""Tests for tables updated in place: upserts, merges and incremental curation by day."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import at, create_raw_df, to_sorted_tuples
from wagelens.operators.curation import curate
from wagelens.operators.listings import deduplicate_by_url
from wagelens.plans.curating import curate_changed_days, read_curated_by_day
from wagelens.plans.merging import CurrentListings
from wagelens.sources.batches import BatchTable, KeyedTable
from wagelens.sources.days import DayPartitionedStore
from wagelens.sources.tables import replace_table


def test_upserts_and_deletes_match_reference_dict(spark, tmp_path):
    schema = StructType.fromDDL("key long, value long")
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], max_upserts=2)
    rng, expected = random.Random(0), {}
    for batch_no in range(7):
        changes = {key: rng.randrange(4) for key in rng.sample(range(10), 5)}
        table.upsert(
            spark.createDataFrame(changes.items(), schema),
            batch_no,
            F.col("value") == 0,
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert to_sorted_tuples(table.read()) == sorted(expected.items())
    assert all("batch_no=6" in path for path in table.read().inputFiles())


def test_publish_rejects_duplicate_batch_number(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), spark.range(1).schema)
    table.publish(spark.range(1), 0)
    with pytest.raises(FileExistsError):
        table.publish(spark.range(5), 0)
    assert to_sorted_tuples(table.read()) == [(0,)]


def test_replace_table_overwrites_previous_version(spark, tmp_path):
    replace_table(spark.range(5), str(tmp_path))
    assert to_sorted_tuples(replace_table(spark.range(1), str(tmp_path))) == [(0,)]


def test_failed_replace_preserves_existing_table(spark, tmp_path):
    path = str(tmp_path / "table")
    replace_table(spark.range(2), path)
    with pytest.raises(Exception, match="executor lost"):
        replace_table(
            spark.sql("SELECT bigint(raise_error('executor lost')) AS id"), path
        )
    assert to_sorted_tuples(spark.read.parquet(path)) == [(0,), (1,)]


def test_writer_expires_only_its_own_superseded_snapshots(spark, tmp_path):
    df = spark.range(1)
    KeyedTable(spark, str(tmp_path), df.schema, ["id"]).replace(df, 0)
    table = KeyedTable(spark, str(tmp_path), df.schema, ["id"], max_upserts=1)
    for batch_no in range(1, 8):
        table.upsert(spark.range(batch_no, batch_no + 1), batch_no)
    assert table.batches() == [0, 4, 5, 6, 7]
    assert to_sorted_tuples(table.read()) == [(row_id,) for row_id in range(8)]


def test_reads_only_requested_day_partitions(spark, tmp_path):
    raw_df = create_raw_df(spark, [{"loaded_at": at(day)} for day in (0, 1, 90)])
    store = DayPartitionedStore(spark, str(tmp_path), raw_df.schema, "loaded_at")
    for batch_no in (0, 0, 1):
        store.add(raw_df, batch_no)
    first_day = (at(0).date() - dt.date(1970, 1, 1)).days
    result_df = store.read([first_day, first_day + 2], before_batch=1)
    assert to_sorted_tuples(result_df, "posting_id") == [(0,)]
    assert all(f"day={first_day}/" in path for path in result_df.inputFiles())


def test_listings_merge_is_atomic_and_idempotent(spark, tmp_path):
    def create_listings_df(*rows):
        records = (
            {"job_url": url, "title": title, "loaded_at": at(day)}
            for url, title, day in rows
        )
        return deduplicate_by_url(
            create_raw_df(spark, records), "loaded_at", "posting_id"
        )

    table = CurrentListings(spark, str(tmp_path))
    table.replace(
        create_listings_df(("a", "x", 1), ("b", "x", 1), ("c", None, 1), ("d", "x", 1))
    )
    source_df = create_listings_df(
        ("b", "y", 1), ("c", None, 2), ("d", None, 2), ("e", "y", 0)
    )
    initial_rows = to_sorted_tuples(table.read())

    with pytest.raises(Exception, match="executor lost"):
        table.merge(
            source_df.withColumn("title", F.raise_error("executor lost").cast("string"))
        )
    assert to_sorted_tuples(table.read()) == initial_rows

    assert set(table.merge(source_df).values()) == {1}
    merged_rows = to_sorted_tuples(table.read().drop("outcome"))
    assert to_sorted_tuples(table.read(), "job_url", "title", "seen_at", "outcome") == [
        ("a", "x", at(1), "untouched"),
        ("b", "x", at(1), "stale"),
        ("c", None, at(2), "refreshed"),
        ("d", None, at(2), "updated"),
        ("e", "y", at(0), "inserted"),
    ]
    assert table.merge(source_df) == {"untouched": 1, "stale": 4}
    assert to_sorted_tuples(table.read().drop("outcome")) == merged_rows


def test_curation_rewrites_only_partitions_with_new_postings(spark, tmp_path):
    rows = [{"loaded_at": at(day)} for day in (0, 1, 2)]
    assert len(curate_changed_days(create_raw_df(spark, rows), str(tmp_path))) == 3
    unchanged_files = set((tmp_path / "load_date=2024-03-02").iterdir())

    raw_df = create_raw_df(
        spark, [*rows, {"loaded_at": at(0, hours=23)}, {"loaded_at": at(5)}]
    )
    assert curate_changed_days(raw_df, str(tmp_path)) == [
        dt.date(2024, 3, 1),
        dt.date(2024, 3, 6),
    ]
    assert curate_changed_days(raw_df, str(tmp_path)) == []
    assert set((tmp_path / "load_date=2024-03-02").iterdir()) == unchanged_files
    curated_df = read_curated_by_day(spark, str(tmp_path))
    assert to_sorted_tuples(curated_df.drop("load_date")) == to_sorted_tuples(
        curate(raw_df)
    )
