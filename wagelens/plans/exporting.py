"""CSV export of postings for use in spreadsheets."""

import datetime as dt

from pyspark.sql import DataFrame

from wagelens.functions.postings import posting_fields
from wagelens.operators.search import DEFAULT_SEARCH, Search, search_postings
from wagelens.schema import SOURCE_KEY_BY_COLUMN
from wagelens.sources.csv_export import read_csv, write_csv

_HITS_TO_SHOW = 5


def _export_and_read_back(df: DataFrame, output_dir: str) -> DataFrame:
    renamed = df.withColumnsRenamed(SOURCE_KEY_BY_COLUMN)
    write_csv(renamed, output_dir)
    return read_csv(df.sparkSession, output_dir, renamed.schema).toDF(*df.columns)


def export_postings(raw: DataFrame, output_dir: str) -> DataFrame:
    """Write all raw postings as CSV and return the rows read back from the export."""
    return _export_and_read_back(
        raw.select("posting_id", *posting_fields()), output_dir
    )


def export_search(
    raw: DataFrame, output_dir: str, day: dt.date, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Write search hits as CSV, print their count and a preview, and return them."""
    hits = _export_and_read_back(search_postings(raw, day, search), output_dir)
    print(f"{hits.count()} hits for '{search.term}' in {search.location}")
    top_hits = hits.orderBy("site_rank", "site").limit(_HITS_TO_SHOW)
    top_hits.select("site", "date_posted", "title", "company").show(truncate=40)
    return hits
