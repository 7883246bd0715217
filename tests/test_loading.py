"""Tests for loading files into the raw table. All postings and malformed lines are synthetic."""

import gzip
import json
import os
from pathlib import Path

import pytest

from tests.support import create_raw_df, settings, to_sorted_tuples
from wagelens.operators.boards import board_sizes
from wagelens.plans.loading import convert_scrapes, load_folder
from wagelens.sources.filesystem import StoragePath
from wagelens.sources.landing import read_landing, write_landing
from wagelens.sources.raw_table import RawTable
from wagelens.streaming.landing import load_continuously
from wagelens.streaming.live_table import StreamTarget


@pytest.fixture
def landing(tmp_path: Path) -> Path:
    (tmp_path / "landing files").mkdir()
    return tmp_path / "landing files"


@pytest.fixture
def raw(spark, tmp_path: Path) -> RawTable:
    return RawTable(spark, str(tmp_path / "raw"))


def make_jsonl_with_titles(*titles: str) -> str:
    return "".join(
        json.dumps({"title": title, "job_url": title}) + "\n" for title in titles
    )


def test_line_numbers_are_preserved_across_input_splits(spark, landing, at_scale):
    texts = [f"line {line_no}" if line_no % 7 else "" for line_no in range(1, 3000)]
    (landing / "file_id=5").mkdir()
    (landing / "file_id=5/part-0").write_text("\n".join(texts[:2000]) + "\n")
    (landing / "file_id=5/part-1").write_text("\n".join(texts[2000:]))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        lines_df = read_landing(spark, str(landing))
    assert to_sorted_tuples(lines_df, "file_id", "line_no", "line_text") == [
        (5, line_no, text) for line_no, text in enumerate(texts, start=1)
    ]


def test_invalid_line_fails_entire_file_and_is_reported(landing, raw, caplog):
    (landing / "file_id=1.json").write_text(make_jsonl_with_titles("a", "a"))
    (landing / "file_id=2.json").write_text(make_jsonl_with_titles("b") + "\n{oops\n")
    load_folder(str(landing), raw)

    assert to_sorted_tuples(raw.read(), "file_id", "line_no", "title") == [
        (1, 1, "a"),
        (1, 2, "a"),
    ]
    columns = ("file_id", "status", "line_count", "first_bad_line", "raw_rows")
    assert to_sorted_tuples(raw.audit(), *columns) == [
        (1, "loaded", 2, None, 2),
        (2, "failed", 3, 2, 0),
    ]
    assert "file_id=2.json failed: line 2 is bad" in caplog.text


def test_load_is_incremental_unless_reload_is_requested(landing, raw):
    (landing / "monday.json").write_text(make_jsonl_with_titles("a", "b"))
    load_folder(str(landing), raw)
    (landing / "tuesday.json.gz").write_bytes(
        gzip.compress(make_jsonl_with_titles("a").encode())
    )
    load_folder(str(landing), raw)
    load_folder(str(landing), raw)
    assert raw.batches() == [0, 1]
    assert to_sorted_tuples(raw.read(), "posting_id", "title") == [
        (0, "a"),
        (1, "b"),
        (2, "a"),
    ]

    load_folder(str(landing / "monday.json"), raw, reload="all")
    assert to_sorted_tuples(raw.read(), "posting_id", "title")[3:] == [
        (3, "a"),
        (4, "b"),
    ]
    assert to_sorted_tuples(board_sizes(raw.read())) == [("unknown", 5, 2)]


def test_processed_files_are_not_reopened(landing, raw):
    (landing / "old.json.gz").write_bytes(
        gzip.compress(make_jsonl_with_titles("a").encode())
    )
    load_folder(str(landing), raw)
    (landing / "old.json.gz").write_bytes(b"no longer readable")
    (landing / "new.json").write_text(make_jsonl_with_titles("b"))
    load_folder(str(landing), raw)
    assert to_sorted_tuples(raw.read(), "title") == [("a",), ("b",)]


def test_interrupted_load_commits_nothing_and_can_be_retried(
    spark, landing, raw, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    raw.publish(create_raw_df(spark, [{"posting_id": 40, "title": "old"}]), 0)
    (landing / "jobs.json").write_text(make_jsonl_with_titles("new"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoragePath, "rename_to", raise_interrupted)
        load_folder(str(landing), raw)
    assert to_sorted_tuples(spark.read.parquet(raw.path), "title") == [("old",)]

    load_folder(str(landing), raw)
    assert to_sorted_tuples(raw.read(), "posting_id", "title") == [
        (40, "old"),
        (41, "new"),
    ]


def test_empty_landing_directory_loads_nothing(landing, raw):
    load_folder(str(landing), raw)
    assert raw.read().isEmpty() and raw.handled_files().isEmpty()


def test_convert_scrapes_writes_landing_files_and_quarantines_bad_records(
    spark, tmp_path, landing, raw
):
    (tmp_path / "scrapes").mkdir()
    (tmp_path / "scrapes/scrape_id=7.csv").write_text(
        '"interval","title","min_amount"\n"hourly","two\nlines ""x"" \\\\",5\n"short"\n"a","cut'
    )
    for _ in range(2):
        convert_scrapes(
            spark, str(tmp_path / "scrapes"), str(landing), str(tmp_path / "bad")
        )
    load_folder(str(landing), raw)

    columns = ("file_id", "pay_interval", "title", "min_amount")
    assert to_sorted_tuples(raw.read(), *columns) == [
        (7, "hourly", 'two\nlines "x" \\', 5.0)
    ]
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "bad")).drop("batch_no")
    ) == [
        (7, 2, "wrong_width", '"short"\n'),
        (7, 3, "cut_short", '"a","cut'),
    ]


def test_stream_loads_each_line_exactly_once_across_restarts(spark, tmp_path, landing):
    target = StreamTarget(str(tmp_path / "stream"))
    (landing / "file_id=1.json").write_text(
        make_jsonl_with_titles("a") + "[]\n" + make_jsonl_with_titles("b")
    )
    (landing / "file_id=2.json").write_text(make_jsonl_with_titles("c"))
    load_continuously(spark, str(landing), target, files_per_batch=1).result()

    late_file = landing / "file_id=3.json"
    late_file.write_text(make_jsonl_with_titles("d"))
    os.utime(late_file, (0, 0))
    loaded_df = load_continuously(spark, str(landing), target).result()

    assert to_sorted_tuples(loaded_df, "file_id", "line_no", "title") == [
        (1, 1, "a"),
        (1, 3, "b"),
        (2, 1, "c"),
        (3, 1, "d"),
    ]
    assert len(set(to_sorted_tuples(loaded_df, "posting_id"))) == 4
    assert to_sorted_tuples(RawTable(spark, target.table_path).quarantine()) == [
        (1, 2, "not_object", "[]")
    ]


@pytest.mark.parametrize(
    "batching", [{"files_per_batch": 1}, {"files_per_batch": 2}, {}]
)
def test_streaming_multipart_file_is_independent_of_batch_size(
    spark, tmp_path, landing, batching
):
    expected = [(-4, line_no, f"job {line_no}") for line_no in range(1, 9)]
    rows = [(*line_key, json.dumps({"title": title})) for *line_key, title in expected]
    lines_df = spark.createDataFrame(
        rows, "file_id long, line_no long, line_text string"
    )
    write_landing(lines_df, str(landing), lines_per_section=3)
    assert len(list(landing.glob("*/part-*"))) == 3
    stream = load_continuously(
        spark, str(landing), StreamTarget(str(tmp_path / "raw")), **batching
    )
    assert to_sorted_tuples(stream.result(), "file_id", "line_no", "title") == expected


def test_scrape_conversion_and_streaming_are_idempotent(spark, tmp_path, landing):
    def convert_and_stream():
        convert_scrapes(
            spark, str(tmp_path / "scrapes"), str(landing), str(tmp_path / "bad")
        )
        stream = load_continuously(
            spark, str(landing), StreamTarget(str(tmp_path / "raw"))
        )
        file_mtimes = {
            (path, path.stat().st_mtime_ns) for path in landing.rglob("part-*")
        }
        return to_sorted_tuples(stream.result(), "title"), file_mtimes

    (tmp_path / "scrapes").mkdir()
    (tmp_path / "scrapes/monday.csv").write_text('"title"\n"a"\n"b"\n')
    (tmp_path / "scrapes/blank.csv").write_text("\n")
    titles, file_mtimes = convert_and_stream()
    assert titles == [("a",), ("b",)] and convert_and_stream() == (titles, file_mtimes)

    (tmp_path / "scrapes/tuesday.csv").write_text('"title"\n"c"\n')
    updated_titles, updated_file_mtimes = convert_and_stream()
    assert updated_titles == [*titles, ("c",)] and updated_file_mtimes > file_mtimes


def test_backlog_is_loaded_in_bounded_batches(landing, raw):
    (landing / "first.json").write_text(make_jsonl_with_titles("first"))
    load_folder(str(landing), raw)
    for file_id in range(9):
        (landing / f"file_id={file_id}.json").write_text(
            make_jsonl_with_titles(str(file_id))
        )
    load_folder(str(landing), raw, files_per_batch=5)
    assert raw.batches() == [0, 1, 2]
    assert to_sorted_tuples(raw.read(), "posting_id") == [(i,) for i in range(10)]
    assert to_sorted_tuples(raw.read(), "title") == [
        (title,) for title in [*"012345678", "first"]
    ]


def test_appends_assign_unique_ids_when_max_long_id_exists(spark, landing, raw):
    existing_ids = [-(2**63), 0, 2**63 - 1]
    raw.publish(
        create_raw_df(
            spark, [{"posting_id": posting_id} for posting_id in existing_ids]
        ),
        0,
    )
    (landing / "jobs.json").write_text(make_jsonl_with_titles("a", "b"))
    for _ in range(2):
        load_folder(str(landing), raw, reload="all")
    assert len(set(to_sorted_tuples(raw.read(), "posting_id"))) == 7
