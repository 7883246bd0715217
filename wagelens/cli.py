"""The command line: ``python -m wagelens --help``."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from typing import get_args

from pyspark.sql import SparkSession

from wagelens.operators.search import DEFAULT_SEARCH, Search
from wagelens.plans.compacting import ROWS_PER_FILE, compact
from wagelens.plans.curating import curate_changed_days, read_curated, rebuild_curated
from wagelens.plans.deliveries import (
    DELIVERY_FILE_NAME,
    ingest_delivery,
    summarize_tables,
)
from wagelens.plans.end_to_end import MODELS, report_salaries, run_all, train_models
from wagelens.plans.exporting import export_search
from wagelens.plans.loading import ReloadMode, convert_scrapes, load_folder
from wagelens.plans.modeling import LEARNERS
from wagelens.plans.reporting import publish_all_reports
from wagelens.queries import catalog
from wagelens.session import build_session
from wagelens.sources.raw_table import RawTable
from wagelens.sources.tables import read_raw, replace_table
from wagelens.streaming.landing import load_continuously
from wagelens.streaming.live_table import StreamTarget

_PATH_ARG_HELP = {
    "scrapes": "folder of the scraper's CSV files",
    "rejects": "table for the CSV records that cannot be read",
    "landing": "folder of JSON-lines landing files",
    "raw": "the raw postings table",
    "curated": "the curated postings table",
    "output": "folder to write to",
    "data": "folder that holds the input tables, each as <name>.parquet",
}


def _convert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn the scraper's CSV files into landing files."""
    convert_scrapes(spark, args.scrapes, args.landing, args.rejects)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the landing files that are not loaded yet to the raw table."""
    raw = RawTable(spark, args.raw)
    load_folder(args.landing, raw, quarantine=args.quarantine, reload=args.reload)


def _receive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load and curate a landing file that is always delivered under the same name."""
    raw = RawTable(spark, args.raw)
    print(f"{args.name}: {ingest_delivery(args.landing, raw, args.curated, args.name)}")
    summarize_tables(raw, args.curated).show()


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the raw table's small files, month by month."""
    compact(RawTable(spark, args.raw), args.rows_per_file)


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load landing files as they arrive, into the raw table <output>/table."""
    load_continuously(
        spark, args.landing, StreamTarget(args.output, args.every)
    ).result()


def _curate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Bring the curated table up to date."""
    job = curate_changed_days if args.by_day else rebuild_curated
    job(read_raw(spark, args.raw), args.curated)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the two salary reports, or with --raw all five, from the tables as they are."""
    if args.raw is None:
        report_salaries(spark, args.curated, args.output).drop("rmse").show(
            100, truncate=False
        )
        return
    raw = read_raw(spark, args.raw)
    curated = read_curated(spark, args.curated)
    for report in publish_all_reports(raw, curated, args.output).values():
        report.show(truncate=False)


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and evaluate salary models on the curated table as it is."""
    for model in train_models(spark, args.curated, args.output, args.models).collect():
        print(f"{model.label}: held-out RMSE {model.rmse}")


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load, curate, publish the five reports and evaluate two salary models."""
    run_all(spark, args.landing, args.raw, args.output, args.reload).show(
        100, truncate=False
    )


def _search(spark: SparkSession, args: argparse.Namespace) -> None:
    """Search the stored postings and export the hits as CSV."""
    search = Search(
        args.sites, args.term, args.location, args.results_wanted, args.hours_old
    )
    export_search(
        read_raw(spark, args.raw), f"{args.output}/search_hits", args.day, search
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query and show its first rows."""
    query = catalog.all_queries()[args.name]
    if "output_dir" in inspect.signature(query).parameters:
        rows = query(spark, args.data, args.output)
    elif args.output:
        rows = replace_table(query(spark, args.data), f"{args.output}/{args.name}")
    else:
        rows = query(spark, args.data)
    rows.show(args.rows, truncate=40)


def _format_catalog_lines() -> Iterator[str]:
    for topic in catalog.TOPICS:
        yield f"\n{topic.__doc__.splitlines()[0]}"
        for name, query in catalog.discover_queries(topic).items():
            yield f"  {name:<29}{query.__doc__.splitlines()[0]}"


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wagelens", description="Job-market analytics on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def command(job: Callable, *paths: str) -> argparse.ArgumentParser:
        added = commands.add_parser(
            job.__name__[1:], help=job.__doc__, description=job.__doc__
        )
        added.set_defaults(job=job)
        for path in paths:
            added.add_argument(
                f"--{path}", required=True, metavar="PATH", help=_PATH_ARG_HELP[path]
            )
        return added

    run = command(_run, "landing", "raw", "output")
    command(_convert, "scrapes", "landing", "rejects")

    load = command(_load, "landing", "raw")
    load.add_argument(
        "--quarantine", action="store_true", help="lose only the bad lines of a file"
    )
    for loader in (run, load):
        which = "which files to append again although they were loaded before"
        loader.add_argument(
            "--reload", choices=get_args(ReloadMode), default="none", help=which
        )

    receive = command(_receive, "landing", "raw", "curated")
    receive.add_argument(
        "--name", default=DELIVERY_FILE_NAME, help="default: %(default)s"
    )

    command(_compact, "raw").add_argument(
        "--rows-per-file", type=int, default=ROWS_PER_FILE
    )

    watch = command(_watch, "landing", "output")
    watch.add_argument(
        "--every", help="such as '1 minute'; without it, stop when caught up"
    )

    curate = command(_curate, "raw", "curated")
    curate.add_argument(
        "--by-day", action="store_true", help="replace only days with new postings"
    )

    command(_report, "curated", "output").add_argument(
        "--raw", metavar="PATH", help=_PATH_ARG_HELP["raw"]
    )

    train = command(_train, "curated", "output")
    train.add_argument("--models", nargs="+", choices=LEARNERS, default=MODELS)

    search = command(_search, "raw", "output")
    search.add_argument("--sites", nargs="+", default=DEFAULT_SEARCH.sites)
    search.add_argument("--term", default=DEFAULT_SEARCH.term)
    search.add_argument("--location", default=DEFAULT_SEARCH.location)
    search.add_argument(
        "--results-wanted", type=int, default=DEFAULT_SEARCH.results_wanted
    )
    search.add_argument("--hours-old", type=int, default=DEFAULT_SEARCH.hours_old)
    today = dt.datetime.now(dt.UTC).date()
    search.add_argument(
        "--day", type=dt.date.fromisoformat, default=today, help="default: today"
    )

    query = command(_query, "data")
    query.add_argument(
        "name", choices=catalog.all_queries(), metavar="NAME", help="see `list`"
    )
    query.add_argument(
        "--output", metavar="PATH", help="folder in which to keep the result"
    )
    query.add_argument("--rows", type=int, default=20, help="how many rows to show")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(arguments)
    if args.command == "list":
        print("\n".join(_format_catalog_lines()))
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wagelens").setLevel(logging.INFO)
    args.job(build_session(), args)
