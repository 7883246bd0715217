"""Compare JSON Lines and CSV parsing with Python's parsers. All malformed input is synthetic."""

import csv
import io
import json
import math
import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests import brute_force
from tests.support import create_input_df, landing_lines, sample_dir, to_sorted_tuples
from wagelens.operators import ingest
from wagelens.queries.ingest import scrape_yield
from wagelens.schema import SOURCE_KEY_BY_COLUMN, POSTING_COLUMNS
from wagelens.sources.csv_export import read_csv, write_csv

SPECIAL_TEXT_FRAGMENTS = [
    "a",
    " ",
    '"',
    "\\",
    "\n",
    "\r",
    "\r\n",
    ",",
    "\t",
    "N",
    "#",
    "é",
    "😀",
    "'",
    "NaN",
]
EDGE_CASE_LINES = [
    "{}",
    ' {"title": "x"} \r',
    '{"title": "a", "title": "b", "min_amount": 5, "min_amount": "6"}',
    '{"title": "a", "title": null, "Title": "c", "pay_interval": "d", "interval": "e"}',
    '{"min_amount": NaN, "title": "NaN \\" NaN", "emails": [NaN, {"z": 1.5, "a": "é"}]}',
    '{"min_amount": "NaN", "max_amount": 1e3, "is_remote": "true", "num_urgent_words": 2.0}',
    '{"num_urgent_words": 2.5, "is_remote": false, "site": true, "date_posted": 1719705600000}',
    '{"num_urgent_words": 2147483648, "min_amount": 123456789012345678901234567890}',
    '{"min_amount": {"a": 1, "a": 2}, "title": "after", "logo": {"title": "nested"}}',
    '{"corrupt": "x", "v": 1, "\\u0074itle": "\\ud83d\\ude00 \\/"}',
    '{"min_amount": Infinity}',
    '{"min_amount": -NaN}',
    '{"min_amount": NaNa}',
    '{"min_amount": 01}',
    '{"title": "tab\there"}',
    '{"title": "\\x"}',
    "{title: 1}",
    '{}, "x": 1',
    '{}], "x": [1',
    "{}}",
    "{},{}",
    "{} // note",
    "NaN",
    '"text"',
    "12",
    "\x0c",
]


def _generate_mutated_lines(rng: random.Random, count: int) -> list[str]:
    def mutate(line: str) -> str:
        position = rng.randrange(len(line) + 1)
        insertion = rng.choice(["", "", *'{}[],:"\\ '])
        return (
            line[:position] + insertion + line[position + rng.choice([0, 1, 1, 99]) :]
        )

    seed_lines = [line for line in EDGE_CASE_LINES if "\\ud" not in line]
    return [mutate(rng.choice(seed_lines)) for _ in range(count)]


def _random_text(rng: random.Random) -> str:
    return "".join(rng.choices(SPECIAL_TEXT_FRAGMENTS, k=rng.randint(0, 5)))


def test_line_validation_and_parsing_match_strict_json_parser(spark):
    long_line = json.dumps(
        {"description": '\\"NaN' * 100_000, "min_amount": float("nan")}
    )
    texts = [
        *EDGE_CASE_LINES,
        long_line,
        *_generate_mutated_lines(random.Random(0), 3000),
    ]
    lines_df = create_input_df(spark, "landing_lines", landing_lines({1: texts}))
    expected = [
        (line_no, *brute_force.parse_line(text))
        for line_no, text in enumerate(texts, start=1)
    ]

    assert to_sorted_tuples(ingest.validate_lines(lines_df), "line_no", "status") == [
        row[:2] for row in expected
    ]
    assert to_sorted_tuples(
        ingest.parse_lines(ingest.filter_valid_lines(lines_df), ["line_no"])
    ) == [
        (line_no, *brute_force.document_fields(document))
        for line_no, status, document in expected
        if status == "loaded"
    ]


def test_schema_drift_uses_last_value_of_duplicate_key(spark):
    lines_by_file = {
        1: ['{"a": 1, "b": {"c": 1, "c": 2}, "a": "1"}', '{"a": NaN, "": []}'],
        2: ['{"a": "x"}'],
    }
    drift_df = ingest.schema_drift(
        create_input_df(spark, "landing_lines", landing_lines(lines_by_file))
    )
    assert to_sorted_tuples(
        drift_df, "field_name", "json_type", "line_count", "file_count"
    ) == [
        ("", "array", 1, 1),
        ("a", "null", 1, 1),
        ("a", "string", 2, 2),
        ("b", "object", 1, 1),
    ]


def _random_scraper_csv(rng: random.Random) -> str:
    header = rng.sample([*SOURCE_KEY_BY_COLUMN.values(), "extra"], rng.randint(2, 18))
    buffer = io.StringIO()
    writer = csv.writer(
        buffer, quoting=csv.QUOTE_NONNUMERIC, escapechar="\\", lineterminator="\n"
    )
    writer.writerow(header)
    for _ in range(rng.randint(0, 6)):
        values = [
            _random_text(rng),
            _random_text(rng),
            "",
            2.0,
            2.5,
            -7,
            1e20,
            True,
            False,
            "inf",
            "1d",
        ]
        writer.writerow(
            rng.choices(values, k=len(header) + rng.choice([0] * 8 + [-1, 1]))
        )
        buffer.write(rng.choice(["", "", "\n"]))
    text = buffer.getvalue()
    return text[: rng.randrange(len(text))] if rng.random() < 0.3 else text


def test_scrape_parsing_matches_csv_module(spark):
    rng = random.Random(0)
    long_csv = '"title","site"\n"' + 'a""\n' * 100_000 + '","x"\n'
    texts = ["", "\n", long_csv, *(_random_scraper_csv(rng) for _ in range(400))]
    rows = [
        {"scrape_id": scrape_id, "csv_text": text}
        for scrape_id, text in enumerate(texts)
    ]
    files_df = create_input_df(spark, "scrape_files", rows)
    valid_df = ingest.parse_scrape_records(files_df).filter(F.col("problem").isNull())
    actual = to_sorted_tuples(valid_df, "scrape_id", "record_no", *POSTING_COLUMNS)
    assert [(row[0], *row[2:]) for row in actual] == [
        (scrape_id, *fields)
        for scrape_id, text in enumerate(texts)
        for fields in brute_force.parse_scraped_postings(text)
    ]


def test_scrape_yield_matches_brute_force(spark):
    data_dir = sample_dir("sf0.01")
    files_table, requests_table, raw_table = (
        pq.read_table(f"{data_dir}/{name}.parquet")
        for name in ("scrape_files", "search_requests", "raw_postings")
    )
    existing_urls = set(raw_table["job_url"].to_pylist())
    expected = []
    for request_id in sorted(set(requests_table["request_id"].to_pylist())):
        texts = [
            file["csv_text"]
            for file in files_table.to_pylist()
            if file["request_id"] == request_id
        ]
        urls = [
            fields[0]
            for text in texts
            for fields in brute_force.parse_scraped_postings(text)
        ]
        distinct_urls = set(urls) - {None}
        expected.append(
            (
                request_id,
                len(texts),
                len(urls),
                len(distinct_urls),
                len(distinct_urls - existing_urls),
            )
        )
    assert to_sorted_tuples(scrape_yield(spark, data_dir)) == expected


def test_csv_export_round_trips(spark, tmp_path):
    rng = random.Random(0)
    texts = [None, "", "\\N", "\\\\N", "\x00", "\ufeff", "long " * 300_000]
    texts += [_random_text(rng) for _ in range(3000)]
    rows = [
        (i, text, rng.choice([None, 1e-7, -math.inf, 0.1 + 0.2]), rng.choice(texts[:6]))
        for i, text in enumerate(texts)
    ]
    df = spark.createDataFrame(
        rows, "id long, first string, amount double, last string"
    )
    write_csv(df, str(tmp_path))
    assert to_sorted_tuples(read_csv(spark, str(tmp_path), df.schema)) == rows
    assert (
        next(tmp_path.glob("*.csv"))
        .read_text()
        .startswith('"id","first","amount","last"\n')
    )
