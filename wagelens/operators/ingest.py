"""Validate and parse incoming data: JSON Lines landing files and the scraper's CSV files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wagelens.functions import csv_records, json_lines
from wagelens.functions.json_lines import STATUS_LOADED
from wagelens.functions.text import is_blank
from wagelens.operators.distribution import join_summary, ensure_parallelism
from wagelens.schema import SOURCE_KEY_BY_COLUMN, POSTING_SCHEMA
from wagelens.workspace import checkpoint


def _evaluate_once(value: Column) -> Column:
    """Evaluate an expensive column once. Catalyst would otherwise inline it into every filter."""
    return F.explode(F.array(value))


def validate_lines(lines: DataFrame, known_good: Column | None = None) -> DataFrame:
    """Add a ``status`` column: ``loaded`` for exactly one JSON object, otherwise the error type.

    Lines for which ``known_good`` is true are not parsed again.
    """
    status = json_lines.line_status(F.col("json"))
    if known_good is not None:
        status = F.when(known_good, STATUS_LOADED).otherwise(status)
    with_json = lines.withColumn(
        "json", json_lines.replace_nan_with_null(F.col("line_text"))
    )
    return with_json.withColumn("status", _evaluate_once(status)).drop("json")


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Return all valid lines, including those from files that also contain invalid lines."""
    return validate_lines(lines).filter(F.col("status") == STATUS_LOADED).drop("status")


def validate_files(lines: DataFrame) -> DataFrame:
    """Summarize each file: line count and range, ``first_bad_line`` and any source metadata."""

    def optional_column(name: str, data_type: str) -> Column:
        return (
            (F.min(name) if name in lines.columns else F.lit(None))
            .cast(data_type)
            .alias(name)
        )

    return (
        validate_lines(lines)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("line_count"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
            F.min(F.when(F.col("status") != STATUS_LOADED, F.col("line_no"))).alias(
                "first_bad_line"
            ),
            F.max("arrived_at").alias("modified_at"),
            optional_column("path", "string"),
            optional_column("file_bytes", "long"),
        )
    )


def select_lines_for_files(
    lines: DataFrame, files: DataFrame, *file_columns: str
) -> DataFrame:
    """Return the lines of ``files`` (rows from :func:`validate_files`), adding ``file_columns``."""
    summary = files.select("file_id", "line_count", *file_columns)
    return join_summary(lines, summary, ["file_id"], "line_count", "line_no").drop(
        "line_count"
    )


def parse_lines(lines: DataFrame, keep: Sequence[Column | str]) -> DataFrame:
    """Parse valid lines into the 17 posting fields, passing through the ``keep`` columns."""
    document = json_lines.parse_document(
        json_lines.replace_nan_with_null(F.col("line_text"))
    )
    parsed = lines.withColumn("document", _evaluate_once(document))
    return parsed.select(*keep, *json_lines.extract_posting_fields(F.col("document")))


def parse_valid_files(lines: DataFrame) -> DataFrame:
    """Parse postings from fully valid files, keeping the file ID, line number and arrival time."""
    valid_files = validate_files(lines).filter(F.col("first_bad_line").isNull())
    return parse_lines(
        select_lines_for_files(lines, valid_files), ["file_id", "line_no", "arrived_at"]
    )


def schema_drift(lines: DataFrame) -> DataFrame:
    """Report counts and first/last seen times per top-level key and JSON type in valid lines."""
    entries = json_lines.parse_tagged_entries(
        json_lines.replace_nan_with_null(F.col("line_text"))
    )
    return (
        filter_valid_lines(lines)
        .select("file_id", "arrived_at", _evaluate_once(entries).alias("entries"))
        .select(
            "file_id",
            "arrived_at",
            F.inline(json_lines.deduplicate_entries(F.col("entries"))),
        )
        .groupBy(
            json_lines.strip_type_tag(F.col("key")).alias("field_name"),
            json_lines.json_type(F.col("value")).alias("json_type"),
        )
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("file_id").alias("file_count"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
        .withColumn(
            "in_schema", F.col("field_name").isin(*SOURCE_KEY_BY_COLUMN.values())
        )
    )


def parse_scrape_records(
    files: DataFrame, keep: Sequence[str] = ("scrape_id",)
) -> DataFrame:
    """Parse ``csv_text`` into one row per record, mapped to posting fields by each file's header.

    ``problem`` is null for a valid record, otherwise ``cut_short`` or ``wrong_width``. Malformed
    records keep their raw text in ``rejected_text`` and have null posting fields.
    """
    text = F.ltrim("csv_text", F.lit("\N{ZERO WIDTH NO-BREAK SPACE}"))
    records = F.filter(
        csv_records.split_records(text), lambda record: ~is_blank(record)
    )

    def parse_cells(record: Column) -> Column:
        return F.transform(csv_records.split_cells(record), csv_records.unquote)

    def get_cell(name: str) -> Column:
        index = F.array_position("header", SOURCE_KEY_BY_COLUMN[name]).cast("int") - 1
        return F.when(F.col("problem").isNull(), F.get("cells", index))

    record = F.col("record")
    parse_error = F.when(~csv_records.is_complete_record(record), "cut_short").when(
        F.size("cells") != F.size("header"), "wrong_width"
    )
    return (
        files.select(*keep, _evaluate_once(records).alias("records"))
        .withColumn("header", _evaluate_once(parse_cells(F.get("records", 0))))
        .select(*keep, "header", F.posexplode("records").alias("record_no", "record"))
        .filter(F.col("record_no") > 0)
        .withColumn("cells", _evaluate_once(parse_cells(record)))
        .withColumn("problem", _evaluate_once(parse_error))
        .select(
            *keep,
            "record_no",
            "problem",
            F.when(F.col("problem").isNotNull(), record).alias("rejected_text"),
            *(
                csv_records.cast_cell(get_cell(f.name), f.dataType).alias(f.name)
                for f in POSTING_SCHEMA
            ),
        )
    )


def scrape_yield(requests: DataFrame, files: DataFrame, raw: DataFrame) -> DataFrame:
    """Count files, valid records, listings and listings not yet in ``raw`` per scrape request."""
    files = files.filter(F.col("request_id").isNotNull())
    record_counts = checkpoint(
        parse_scrape_records(
            ensure_parallelism(files, ["scrape_id"]), keep=["request_id"]
        )
        .filter(F.col("problem").isNull())
        .groupBy("request_id", "job_url")
        .agg(F.count("*").alias("records"))
    )
    listings = record_counts.filter(F.col("job_url").isNotNull())
    url_counts = checkpoint(
        listings.groupBy("job_url").agg(F.count("*").alias("requests"))
    )
    new_urls = url_counts.join(raw.select("job_url").distinct(), "job_url", "left_anti")
    new_listings = join_summary(
        listings, new_urls, ["job_url"], "requests", spread_by="request_id"
    )

    def agg_by_request(df: DataFrame, agg_expr: Column) -> DataFrame:
        return df.groupBy("request_id").agg(agg_expr)

    return (
        requests.select("request_id")
        .distinct()
        .join(
            agg_by_request(files, F.count("*").alias("file_count")),
            "request_id",
            "left",
        )
        .join(
            agg_by_request(record_counts, F.sum("records").alias("records")),
            "request_id",
            "left",
        )
        .join(
            agg_by_request(listings, F.count("*").alias("listings")),
            "request_id",
            "left",
        )
        .join(
            agg_by_request(new_listings, F.count("*").alias("new_listings")),
            "request_id",
            "left",
        )
        .fillna(0)
    )
