"""Tests that raw table compaction never loses or duplicates postings, even when interrupted."""

import json
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    at,
    create_input_df,
    landing_lines,
    postings,
    settings,
    to_sorted_tuples,
)
from wagelens.cli import main
from wagelens.plans.compacting import compact, summarize_monthly_layout
from wagelens.plans.loading import load_lines
from wagelens.queries.inputs import raw_postings
from wagelens.sources.filesystem import StoragePath
from wagelens.sources.raw_table import RawTable
from wagelens.sources.tables import read_raw, stream_table

# The loaded_at values of each batch, as hour offsets from 1 March. One batch spans two months.
BATCH_HOUR_OFFSETS = [[-30, -30], [-1, 0], [5, 6], [40 * 24]]


@pytest.fixture
def raw(spark, tmp_path) -> RawTable:
    table = RawTable(spark, str(tmp_path / "raw_postings.parquet"))
    rows = iter(
        postings(
            {"loaded_at": at(hours=offset)}
            for offsets in BATCH_HOUR_OFFSETS
            for offset in offsets
        )
    )
    for batch_no, offsets in enumerate(BATCH_HOUR_OFFSETS):
        batch_df = create_input_df(spark, "raw_postings", [next(rows) for _ in offsets])
        table.publish(batch_df.coalesce(1), batch_no)
    return table


def get_data_file_mtimes(raw: RawTable) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns
        for file in Path(raw.path).glob("batch_no=*/*.parquet")
    }


def test_compacts_by_utc_month_and_skips_already_compact_months(spark, raw):
    rows = to_sorted_tuples(raw.read())
    mtimes_before = get_data_file_mtimes(raw)
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        assert compact(raw, rows_per_file=2) == [202402, 202403]
    mtimes_after = get_data_file_mtimes(raw)
    assert to_sorted_tuples(summarize_monthly_layout(raw), "month", "files") == [
        (202402, 2),
        (202403, 2),
        (202404, 1),
    ]
    assert [
        file.parent.name for file, _ in mtimes_before.items() & mtimes_after.items()
    ] == ["batch_no=3"]
    assert len(list(Path(raw.superseded_path).rglob("*.parquet"))) == 3
    assert to_sorted_tuples(raw.read()) == rows and spark.read.parquet(
        raw.path
    ).count() == len(rows)

    assert (
        compact(raw, rows_per_file=2) == []
        and get_data_file_mtimes(raw) == mtimes_after
    )
    main(["compact", "--raw", raw.path])
    assert len(get_data_file_mtimes(raw)) == 3 and to_sorted_tuples(raw.read()) == rows


def test_readers_see_each_posting_exactly_once_after_interruption(
    spark, raw, monkeypatch
):
    expected = to_sorted_tuples(raw.read(), "posting_id")
    original_rename = StoragePath.rename_to

    def rename_then_raise(path: StoragePath, target: StoragePath) -> None:
        original_rename(path, target)
        raise InterruptedError

    monkeypatch.setattr(StoragePath, "rename_to", rename_then_raise)
    # Five renames: two publish the compacted months, then three archive the superseded files.
    for _ in range(5):
        with pytest.raises(InterruptedError):
            compact(raw)
        assert to_sorted_tuples(read_raw(spark, raw.path), "posting_id") == expected
        assert (
            to_sorted_tuples(
                raw_postings(spark, str(Path(raw.path).parent)), "posting_id"
            )
            == expected
        )
    assert compact(raw) == [] and len(get_data_file_mtimes(raw)) == 3


def test_compacted_table_accepts_new_batches_and_late_arriving_rows(spark, raw):
    lines_df = create_input_df(
        spark, "landing_lines", landing_lines({1: [json.dumps({"title": "new"})]})
    )
    load_lines(lines_df, raw)
    compact(raw)
    assert raw.next_batch() == 5
    raw.publish(
        create_input_df(spark, "raw_postings", postings([{"posting_id": 100}])), 5
    )
    load_lines(lines_df, raw)
    rows = to_sorted_tuples(raw.read())
    assert len({row[0] for row in rows}) == len(rows) == 10

    assert compact(raw)[0] == 202403
    assert to_sorted_tuples(raw.read()) == rows and raw.handled_files().count() == 2


def test_stream_fails_instead_of_reprocessing_compacted_rows(spark, raw, tmp_path):
    def run_stream(sink_name: str, **options: bool) -> int:
        stream_df = stream_table(spark, str(tmp_path), "raw_postings", **options)
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{tmp_path}/{sink_name}-state"
        )
        writer.trigger(availableNow=True).start(
            f"{tmp_path}/{sink_name}"
        ).awaitTermination()
        return spark.read.parquet(f"{tmp_path}/{sink_name}").count()

    assert run_stream("earlier") == 7
    compact(raw)
    with pytest.raises(StreamingQueryException, match="was compacted"):
        run_stream("earlier")
    assert run_stream("later", accept_compacted=True) == 7


def test_compacting_empty_table_is_noop(spark, tmp_path):
    assert compact(RawTable(spark, str(tmp_path / "raw"))) == []
