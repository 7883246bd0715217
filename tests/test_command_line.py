"""End-to-end tests for the CLI jobs, using synthetic postings."""

import csv
import json
from pathlib import Path

import pytest

from tests.support import assert_same_rows, to_sorted_tuples
from wagelens.cli import main
from wagelens.plans import end_to_end
from wagelens.queries.catalog import all_queries


def _make_posting(index: int) -> dict:
    is_engineer = index % 2
    return {
        "site": "indeed",
        "title": "Data Engineer" if is_engineer else "Data Analyst",
        "company": "Apple Farms" if is_engineer else "Acme",
        "location": "Reno, NV",
        "job_type": "fulltime",
        "date_posted": "2024-03-01",
        "interval": "yearly",
        "min_amount": 150_000 if is_engineer else 70_000,
        "max_amount": 170_000 if is_engineer else 90_000,
        "is_remote": index % 4 == 0,
        "description": f"{'build' if is_engineer else 'count'} things in team {index % 5}",
    }


@pytest.fixture
def paths(tmp_path: Path) -> list[str]:
    (tmp_path / "landing").mkdir()
    lines = (json.dumps(_make_posting(i)) + "\n" for i in range(40))
    (tmp_path / "landing/good.json").write_text("".join(lines))
    (tmp_path / "landing/bad.json").write_text(
        json.dumps(_make_posting(0)) + "\nnot json\n"
    )
    return [
        str(tmp_path / name) for name in ("landing", "raw_postings.parquet", "output")
    ]


def assert_summary_is_complete(summary_df) -> None:
    assert_same_rows(
        to_sorted_tuples(
            summary_df.filter("section != 'model'"), "section", "label", "amount"
        ),
        [
            ("category", "Analyst", 80_000.0),
            ("category", "Engineer", 160_000.0),
            ("company", "Acme", 80_000.0),
            ("company", "Apple Farms", 160_000.0),
            ("employer", "Amazon", 0.0),
            ("employer", "Apple", 20.0),
            ("employer", "Facebook/Meta", 0.0),
            ("employer", "Google", 0.0),
            ("employer", "Netflix", 0.0),
            ("relevant", "Other Jobs", 20.0),
            ("relevant", "Relevant Jobs", 20.0),
            ("remote", "Non-Remote Jobs", 30.0),
            ("remote", "Remote Jobs", 10.0),
            ("rows", "curated", 40.0),
            ("rows", "raw", 40.0),
        ],
    )
    rmse_by_model = dict(
        to_sorted_tuples(summary_df.filter("rmse IS NOT NULL"), "label", "rmse")
    )
    assert (
        rmse_by_model.keys() == {"linear", "forest"}
        and max(rmse_by_model.values()) < 30_000
    )


@pytest.mark.parametrize("stage", ["rebuild_curated", "SalaryExperiment"])
def test_interrupted_run_completes_on_retry(spark, paths, monkeypatch, stage):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(end_to_end, stage, raise_interrupted)
        end_to_end.run_all(spark, *paths)
    assert not Path(paths[2], "evaluations").exists()
    assert Path(paths[2], "reports/top_companies").exists() == (
        stage != "rebuild_curated"
    )
    assert_summary_is_complete(end_to_end.run_all(spark, *paths))


def test_run_with_only_malformed_file_reports_zeros(spark, paths):
    summary_df = end_to_end.run_all(spark, f"{paths[0]}/bad.json", *paths[1:])
    assert (
        to_sorted_tuples(summary_df, "amount", "rmse")
        == [(None, None)] * 2 + [(0.0, None)] * 11
    )


def test_load_curate_query_and_search(spark, paths, capsys):
    landing_dir, raw_dir, output_dir = paths
    main(["load", "--landing", landing_dir, "--raw", raw_dir, "--quarantine"])
    main(["curate", "--raw", raw_dir, "--curated", f"{output_dir}/curated", "--by-day"])
    assert spark.read.parquet(f"{output_dir}/curated").count() == 41

    main(
        [
            "query",
            "salary_by_company",
            "--data",
            str(Path(raw_dir).parent),
            "--output",
            output_dir,
        ]
    )
    by_company_df = spark.read.parquet(f"{output_dir}/salary_by_company")
    assert to_sorted_tuples(by_company_df, "company", "postings") == [
        ("Acme", 21),
        ("Apple Farms", 20),
    ]

    search_args = [
        "--term",
        "ENGINEER",
        "--location",
        "Reno, NV",
        "--day",
        "2024-03-02",
    ]
    main(
        [
            "search",
            "--raw",
            raw_dir,
            "--output",
            output_dir,
            "--results-wanted",
            "7",
            *search_args,
        ]
    )
    assert "7 hits for 'ENGINEER' in Reno, NV" in capsys.readouterr().out
    with next(Path(output_dir, "search_hits").glob("*.csv")).open() as csv_file:
        assert [row["site_rank"] for row in csv.DictReader(csv_file)] == list("1234567")


@pytest.mark.parametrize("layout", [[], ["--by-day"]])
def test_report_and_train_do_not_modify_curated_table(spark, paths, capsys, layout):
    landing_dir, raw_dir, output_dir = paths
    curated_dir = Path(output_dir, "curated")
    main(["load", "--landing", landing_dir, "--raw", raw_dir])
    main(["curate", "--raw", raw_dir, "--curated", str(curated_dir), *layout])
    mtimes_before = {(path, path.stat().st_mtime_ns) for path in curated_dir.rglob("*")}

    main(
        [
            "report",
            "--raw",
            raw_dir,
            "--curated",
            str(curated_dir),
            "--output",
            output_dir,
        ]
    )
    main(
        [
            "train",
            "--curated",
            str(curated_dir),
            "--output",
            output_dir,
            "--models",
            "linear",
        ]
    )
    top_companies = to_sorted_tuples(
        spark.read.parquet(f"{output_dir}/reports/top_companies"), "company"
    )
    assert top_companies == [("Acme",), ("Apple Farms",)]
    assert "linear: held-out RMSE" in capsys.readouterr().out
    assert {
        (path, path.stat().st_mtime_ns) for path in curated_dir.rglob("*")
    } == mtimes_before


def test_report_and_train_require_only_curated_table_and_preserve_outputs_if_missing(
    spark, paths
):
    landing_dir, raw_dir, output_dir = paths
    curated_dir = Path(raw_dir).with_name("curated")
    empty_dir = Path(raw_dir).with_name("empty")
    empty_dir.mkdir()
    main(["load", "--landing", landing_dir, "--raw", raw_dir])
    main(["curate", "--raw", raw_dir, "--curated", str(curated_dir)])
    main(["report", "--curated", str(curated_dir), "--output", output_dir])
    summary_df = end_to_end.train_models(
        spark, str(curated_dir), output_dir, ["linear"]
    )
    assert to_sorted_tuples(summary_df, "label", "amount") == [("linear", 40.0)]
    assert spark.read.parquet(f"{output_dir}/reports/category_salaries").count() == 2

    mtimes_before = {
        (path, path.stat().st_mtime_ns) for path in Path(output_dir).rglob("*")
    }
    for step in (end_to_end.report_salaries, end_to_end.train_models):
        for invalid_path in (empty_dir, empty_dir / "nothing"):
            with pytest.raises(FileNotFoundError):
                step(spark, str(invalid_path), output_dir)
    assert {
        (path, path.stat().st_mtime_ns) for path in Path(output_dir).rglob("*")
    } == mtimes_before


def test_changed_file_is_logged_and_reloaded_only_with_reload_flag(
    spark, paths, caplog
):
    landing_dir, raw_dir, output_dir = paths
    path_args = ["--landing", landing_dir, "--raw", raw_dir]
    main(["load", *path_args])
    Path(landing_dir, "good.json").write_text(json.dumps(_make_posting(1)) + "\n")
    main(["load", *path_args])
    assert (
        "good.json has changed" in caplog.text
        and "bad.json has changed" not in caplog.text
    )
    assert spark.read.parquet(raw_dir).count() == 40

    main(["run", *path_args, "--output", output_dir, "--reload", "changed"])
    main(["load", *path_args, "--reload", "changed"])
    assert (
        spark.read.parquet(raw_dir).count()
        == spark.read.parquet(f"{output_dir}/curated").count()
        == 41
    )


def test_list_command_prints_all_queries(capsys):
    main(["list"])
    stdout = capsys.readouterr().out
    assert all(f"  {name} " in stdout for name in all_queries())
