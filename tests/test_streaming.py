"""Test that streams match batch results across micro-batch splits, restarts and replays."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import odd_tables
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    at,
    posting_with_salary,
    postings,
    to_sorted_tuples,
    write_data_dir,
)
from wagelens.queries import streams
from wagelens.queries.inputs import curated_postings, raw_postings
from wagelens.queries.sql import load_statement
from wagelens.sources.filesystem import StoragePath
from wagelens.sources.tables import stream_table
from wagelens.streaming.live_table import StreamTarget
from wagelens.streaming.postings import pay_changes


@pytest.fixture
def data(tmp_path: Path) -> Path:
    write_data_dir(tmp_path / "data")
    return tmp_path / "data"


def append_random_batches(data_dir: Path, waves: int = 3):
    """Append a random batch of postings and search requests, then yield the batch number."""
    tables = odd_tables.generate_tables()
    rng = random.Random(1)
    table_names = ("raw_postings", "search_requests")
    for name in table_names:
        rng.shuffle(tables[name])
    for batch_no in range(waves):
        for name in table_names:
            append_parquet_file(data_dir, name, tables[name][batch_no::waves])
        yield batch_no


def crash_after_publish(monkeypatch, run_query) -> None:
    """Fail after a micro-batch is published but before the stream commits it, forcing a replay."""
    original_rename = StoragePath.rename_to

    def rename_and_fail(source, target):
        original_rename(source, target)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoragePath, "rename_to", rename_and_fail)
        run_query()


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (streams.stream_raw_reports, "raw_report_counts"),
        (streams.stream_company_salary, "live_company_salary"),
        (streams.stream_sliding_salary, "sliding_salary"),
        (streams.stream_pay_changes, "pay_changes"),
        (streams.stream_search_alerts, "search_alerts"),
    ],
)
def test_stored_aggregates_match_batch_sql(
    spark, data, tmp_path, monkeypatch, query, expected
):
    def run_query():
        return query(spark, str(data), str(tmp_path))

    for batch_no in append_random_batches(data):
        if batch_no == 1:
            crash_after_publish(monkeypatch, run_query)
        assert_matches_sql(run_query(), load_statement(expected), data)


def test_curated_rows_are_appended_once(spark, data, tmp_path):
    for _ in append_random_batches(data):
        curated_df = streams.stream_curate_postings(spark, str(data), str(tmp_path))
        assert_matches_sql(curated_df, load_statement("curate_postings"), data)


def test_each_listing_is_emitted_once_in_its_first_batch(
    spark, data, tmp_path, monkeypatch
):
    def run_query():
        return streams.stream_new_listings(spark, str(data), str(tmp_path))

    previously_emitted = set()
    for batch_no in append_random_batches(data, waves=4):
        if batch_no == 1:
            crash_after_publish(monkeypatch, run_query)
        emitted = to_sorted_tuples(run_query())
        with_url_df = raw_postings(spark, str(data)).dropna(subset=["job_url"])
        input_rows = to_sorted_tuples(
            with_url_df, "job_url", "posting_id", "title", "company"
        )
        assert [row[0] for row in emitted] == sorted({row[0] for row in input_rows})
        assert previously_emitted <= set(emitted) <= set(input_rows)
        previously_emitted = set(emitted)


@pytest.mark.parametrize(
    "query", [streams.stream_curate_postings, streams.stream_score_postings]
)
def test_partially_failed_batch_is_written_exactly_once(spark, data, tmp_path, query):
    rows = postings(
        posting_with_salary(5000 + i, description=f"job {i}") for i in range(6)
    )
    append_parquet_file(data, "raw_postings", rows[:2])
    query(spark, str(data), str(tmp_path))
    append_parquet_file(data, "raw_postings", rows[2:4])
    append_parquet_file(data, "raw_postings", rows[4:])

    # Corrupt one of the batch's two files so that the batch fails partway through.
    last_file = max((data / "raw_postings.parquet").iterdir())
    original_bytes = last_file.read_bytes()
    last_file.write_bytes(bytes(len(original_bytes)))
    with pytest.raises(StreamingQueryException):
        query(spark, str(data), str(tmp_path))
    last_file.write_bytes(original_bytes)
    assert to_sorted_tuples(query(spark, str(data), str(tmp_path)), "posting_id") == [
        (n,) for n in range(6)
    ]


def test_report_counts_are_zero_for_empty_source(spark, tmp_path):
    (tmp_path / "raw_postings.parquet").mkdir()
    assert (
        to_sorted_tuples(streams.stream_raw_reports(spark, str(tmp_path)), "postings")
        == [(0,)] * 9
    )


def test_running_stream_removes_listing_when_pay_reverts(spark, data, tmp_path):
    pay_history = [(5, 5000), (6, 7000), (7, 5000), (1, 4000)]
    rows = postings(
        posting_with_salary(pay, job_url="job", loaded_at=at(day))
        for day, pay in pay_history
    )
    target = StreamTarget(str(tmp_path / "live"), every="100 milliseconds")
    live_table = pay_changes(stream_table(spark, str(data), "raw_postings"), target)
    snapshots = []
    try:
        for row in rows:
            append_parquet_file(data, "raw_postings", [row])
            live_table.query.processAllAvailable()
            snapshots.append(
                to_sorted_tuples(live_table.read(), "first_salary", "last_salary")
            )
        assert (
            "rocksdbGetCount"
            in live_table.query.lastProgress["stateOperators"][0]["customMetrics"]
        )
    finally:
        live_table.query.stop()
    assert snapshots == [[], [(5000, 7000)], [], [(4000, 5000)]]
