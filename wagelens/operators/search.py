"""Job search over stored postings: single searches, batches of logged requests, and alerts."""

import datetime as dt
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelens.functions.dates import parse_iso_date, utc_date
from wagelens.functions.postings import posting_fields
from wagelens.operators.distribution import join_lookup, join_summary
from wagelens.operators.ordering import locate_ranges
from wagelens.operators.substrings import join_contained

ALERT_HOURS = 7 * 24

_SEARCH_KEY = ("site", "location", "term")
_POSITIONS_PER_PAGE = 128


@dataclass(frozen=True)
class Search:
    """Search parameters. Defaults define the standard search and fill nulls in logged requests."""

    sites: Sequence[str] = ("indeed", "linkedin", "zip_recruiter", "glassdoor")
    term: str = "data analyst"
    location: str = "San Francisco, CA"
    results_wanted: int = 100
    hours_old: int = 200


DEFAULT_SEARCH = Search()


def search_postings(
    raw: DataFrame, day: dt.date, search: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Return the newest ``results_wanted`` hits per board, ranked, for a search made on ``day``.

    Posting dates have day granularity, so ``hours_old`` is rounded up to whole days.
    """
    lookback_days = min(math.ceil(search.hours_old / 24), (day - dt.date.min).days)
    # ISO dates sort lexicographically, and a string range filter allows Parquet data skipping.
    is_recent = F.col("date_posted").between(
        str(day - dt.timedelta(lookback_days)), str(day)
    )
    newest_first = Window.partitionBy("site").orderBy(
        F.desc("date_posted"), "posting_id"
    )
    site_rank = F.row_number().over(newest_first).alias("site_rank")
    return (
        raw.filter(
            F.col("site").isin(*search.sites) & (F.col("location") == search.location)
        )
        .filter(F.lower("title").contains(search.term.lower()))
        .filter(is_recent & parse_iso_date().isNotNull())
        .select("posting_id", site_rank, *posting_fields())
        .filter(F.col("site_rank") <= search.results_wanted)
    )


def expand_requests_by_board(
    requests: DataFrame, defaults: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Return one row per distinct request and board, filling null parameters from ``defaults``."""
    sites = F.coalesce("site_name", F.array(*map(F.lit, defaults.sites)))
    searches = requests.select(
        "request_id",
        "requested_at",
        F.explode(sites).alias("site"),
        F.coalesce("location", F.lit(defaults.location)).alias("location"),
        F.lower(F.coalesce("search_term", F.lit(defaults.term))).alias("term"),
        F.coalesce("results_wanted", F.lit(defaults.results_wanted)).alias(
            "results_wanted"
        ),
        F.coalesce("hours_old", F.lit(defaults.hours_old)).alias("hours_old"),
    )
    return searches.filter(F.col("site").isNotNull()).distinct()


def select_searchable_postings(raw: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the search columns and ``extra_cols`` of postings with a site, location and title."""
    return raw.dropna(subset=["site", "location", "title"]).select(
        "posting_id", "site", "location", F.lower("title").alias("title"), *extra_cols
    )


def _match_search_terms(postings: DataFrame, windows: DataFrame) -> DataFrame:
    """Return one row per posting and distinct matching term searched on its board and location.

    A posting's ``point`` must also lie between the term's minimum ``start`` and maximum ``stop``.
    """
    market_key = ["site", "location"]
    point = F.col("point")
    titles = postings.groupBy(*market_key, "title").agg(F.count("*").alias("postings"))
    terms = windows.groupBy(*_SEARCH_KEY).agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    matches = join_contained(titles, "title", terms, "term", within=market_key)
    return (
        join_summary(
            postings, matches, [*market_key, "title"], "postings", "posting_id"
        )
        .filter((point >= F.col("start")) & (point < F.col("stop")))
        .select(*_SEARCH_KEY, point, "posting_id")
    )


def _fetch_hits(ranges: DataFrame, ranked: DataFrame) -> DataFrame:
    """Return the postings in each position range by joining on fixed-size pages."""

    def page_index(position_col: str) -> Column:
        return F.floor(F.col(position_col) / _POSITIONS_PER_PAGE)

    pages = ranked.groupBy(page_index("position").alias("page")).agg(
        F.collect_list(F.struct("position", "posting_id")).alias("postings")
    )
    overlapping_pages = F.explode(
        F.sequence(page_index("first_position"), page_index("last_position"))
    )
    position = F.col("position")
    first_position = F.col("first_position")
    site_rank = (position - first_position + 1).cast("int").alias("site_rank")
    return (
        join_lookup(
            ranges.withColumn("page", overlapping_pages),
            pages,
            "page",
            spread_by="request_id",
        )
        .select(
            "request_id",
            "site",
            "first_position",
            "last_position",
            F.inline("postings"),
        )
        .filter(position.between(first_position, F.col("last_position")))
        .select("request_id", "posting_id", "site", site_rank)
    )


def run_search_requests(
    requests: DataFrame, raw: DataFrame, defaults: Search = DEFAULT_SEARCH
) -> DataFrame:
    """Return the hits for every logged request, as if :func:`search_postings` were run for each.

    Many requests repeat the same search, so this avoids joining each request to all its matches.
    Matching postings are sorted once per distinct search, newest first. A request's hits are then
    a contiguous range of positions, and only the pages that overlap that range are fetched.
    """
    searches = expand_requests_by_board(requests, defaults).filter(
        F.col("results_wanted") >= 1
    )
    dated_postings = select_searchable_postings(raw, "date_posted").filter(
        parse_iso_date().isNotNull()
    )

    # Days are negated so that ascending order is newest first.
    dated_postings = dated_postings.withColumn(
        "point", (-F.unix_date(parse_iso_date())).cast("long")
    )
    search_day = -F.unix_date(utc_date("requested_at")).cast("long")
    windows = searches.withColumns(
        {"start": search_day, "stop": search_day + F.ceil(F.col("hours_old") / 24) + 1}
    )
    matches = _match_search_terms(dated_postings, windows)
    ranked, ranges = locate_ranges(
        matches, "posting_id", windows, ["request_id", "results_wanted"], _SEARCH_KEY
    )

    max_position = F.col("first_position") + F.col("results_wanted") - 1
    return _fetch_hits(
        ranges.withColumn("last_position", F.least("last_position", max_position)),
        ranked,
    )


def count_alerts(
    searches: DataFrame, postings: DataFrame, hours: int = ALERT_HOURS
) -> DataFrame:
    """Count matches loaded within ``hours`` after each request, with first and last load times.

    Takes the outputs of :func:`expand_requests_by_board` and :func:`select_searchable_postings`,
    the latter with ``loaded_at``. The count is the length of a position range in load order, so the
    cost scales with requests plus postings, not with the number of alerts.
    """
    expiry = F.timestamp_micros(
        F.unix_micros("requested_at") + hours * 3600 * 1_000_000
    )
    windows = searches.withColumns({"start": F.col("requested_at"), "stop": expiry})
    matches = _match_search_terms(
        postings.withColumnRenamed("loaded_at", "point"), windows
    )
    ranked, ranges = locate_ranges(
        matches, "posting_id", windows, ["request_id"], _SEARCH_KEY
    )

    length = F.col("last_position") - F.col("first_position") + 1
    unpivoted = F.stack(
        F.lit(2), "first_position", length, "last_position", F.lit(0).cast("long")
    )
    endpoints = ranges.select("request_id", unpivoted.alias("position", "alerts"))
    return (
        join_lookup(
            endpoints,
            ranked.select("position", "point"),
            "position",
            spread_by="request_id",
        )
        .groupBy("request_id")
        .agg(
            F.sum("alerts").alias("alerts"),
            F.min("point").alias("first_alert_at"),
            F.max("point").alias("last_alert_at"),
        )
    )
