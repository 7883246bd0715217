"""Tests for storing many small landing files in one directory. All file contents are synthetic."""

from tests.support import to_sorted_tuples
from wagelens.plans.loading import convert_scrapes
from wagelens.sources import landing
from wagelens.sources.filesystem import StoragePath


def test_convert_scrapes_writes_one_file_per_scrape_in_shared_directory(
    spark, tmp_path
):
    (tmp_path / "scrapes").mkdir()
    for scrape_id in range(40):
        (tmp_path / f"scrapes/scrape_id={scrape_id}.csv").write_text('"title"\n"a"\n')
    convert_scrapes(
        spark, *(str(tmp_path / name) for name in ("scrapes", "landing", "bad"))
    )
    files = list((tmp_path / "landing").rglob("part-*.txt"))
    assert len(files) == 40 and len({file.parent for file in files}) == 1
    lines_df = landing.scan_landing(spark, str(tmp_path / "landing"))
    assert to_sorted_tuples(lines_df, "file_id") == [
        (file_id,) for file_id in range(40)
    ]


def test_landing_files_are_listed_without_spark_job_and_round_trip_on_any_filesystem(
    spark, tmp_path, monkeypatch
):
    rows = [
        (file_id, line_no, f"é {file_id}" * (line_no % 3))
        for file_id in range(-5, 35)
        for line_no in (1, 2, 3)
    ]
    lines_df = spark.createDataFrame(
        rows, "file_id long, line_no long, line_text string"
    )
    landing.write_landing(lines_df, str(tmp_path / "mounted"), lines_per_section=2)
    get_job_ids = spark.sparkContext.statusTracker().getJobIdsForGroup
    last_job_id = max(get_job_ids())
    landing.scan_landing(spark, str(tmp_path / "mounted"))
    assert max(get_job_ids()) == last_job_id

    monkeypatch.setattr(StoragePath, "mounted_path", lambda path: None)
    landing.write_landing(lines_df, str(tmp_path / "other"), lines_per_section=2)
    for name in ("mounted", "other"):
        actual_df = landing.read_landing(spark, str(tmp_path / name))
        assert to_sorted_tuples(actual_df, "file_id", "line_no", "line_text") == rows
