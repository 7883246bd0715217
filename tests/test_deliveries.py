"""Tests for ingesting a feed that repeatedly overwrites one file, using synthetic postings."""

import json
import os
from pathlib import Path

import pytest

from tests.support import posting_with_salary, to_sorted_tuples
from wagelens.cli import main
from wagelens.plans import deliveries
from wagelens.plans.loading import load_folder
from wagelens.sources.raw_table import RawTable


def make_json_line(salary: int, url: str = "job/1") -> str:
    return (
        json.dumps(
            posting_with_salary(
                salary, job_url=url, company="Acme", description="count"
            )
        )
        + "\n"
    )


class DeliveryHarness:
    def __init__(self, spark, base_dir: Path) -> None:
        self.landing = base_dir / "in box"
        self.curated = str(base_dir / "curated")
        self.raw = RawTable(spark, str(base_dir / "raw"))
        self._clock = 1_700_000_000
        self.landing.mkdir()

    def deliver(self, content: str) -> None:
        self._clock += 1
        (self.landing / "jobs.json").write_text(content)
        os.utime(self.landing / "jobs.json", (self._clock, self._clock))

    def receive(self) -> tuple:
        status = deliveries.ingest_delivery(str(self.landing), self.raw, self.curated)
        return (
            status,
            *to_sorted_tuples(deliveries.summarize_tables(self.raw, self.curated))[0],
        )


@pytest.fixture
def feed(spark, tmp_path) -> DeliveryHarness:
    return DeliveryHarness(spark, tmp_path)


def test_ingestion_is_idempotent_and_failures_do_not_block_later_deliveries(
    feed, caplog
):
    feed.deliver("")
    assert feed.receive() == ("failed", 0, 0, 0, None)
    assert feed.receive() == ("unchanged", 0, 0, 0, None)
    feed.deliver(make_json_line(50_000))
    assert feed.receive() == ("loaded", 1, 1, 1, 50_000)
    feed.deliver(make_json_line(70_000, "job/2") + "{\n")
    assert feed.receive() == ("failed", 1, 1, 1, 50_000)
    assert feed.receive()[0] == "unchanged"
    assert "it is empty" in caplog.text and "line 2 is bad" in caplog.text
    feed.deliver(make_json_line(50_000))
    assert feed.receive() == ("loaded", 2, 1, 2, 50_000)


def test_run_interrupted_before_curation_completes_on_retry(feed, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    feed.deliver(make_json_line(50_000))
    feed.receive()
    feed.deliver(make_json_line(70_000, "job/2"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(deliveries, "rebuild_curated", raise_interrupted)
        feed.receive()
    assert feed.receive() == ("unchanged", 2, 2, 2, 60_000)


def test_skips_file_already_ingested_by_load_folder(feed, capsys):
    feed.deliver(make_json_line(50_000))
    load_folder(str(feed.landing), feed.raw)
    table_args = ["--raw", feed.raw.path, "--curated", feed.curated]
    main(["receive", "--landing", str(feed.landing), *table_args])
    assert (
        "jobs.json: unchanged" in capsys.readouterr().out
        and feed.raw.read().count() == 1
    )


def test_missing_delivery_raises_file_not_found(feed):
    with pytest.raises(FileNotFoundError):
        feed.receive()
