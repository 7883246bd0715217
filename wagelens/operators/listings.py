"""Deduplication, upserts and version history for listings, keyed by job URL."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelens.functions.dates import utc_date
from wagelens.functions.postings import posting_fields
from wagelens.functions.titles import title_category
from wagelens.operators.distribution import get_shuffle_partitions
from wagelens.operators.ordering import range_partition
from wagelens.operators.sketches import heavy_hitters
from wagelens.schema import POSTING_COLUMNS
from wagelens.workspace import checkpoint

VERSIONED_FIELDS = ("title", "pay_interval", "min_amount", "max_amount")
_MAX_SKEWED_LISTINGS = 2_000


def _latest(value: Column | str) -> Column:
    return F.max_by(value, F.struct("loaded_at", "posting_id"))


def latest_postings(raw: DataFrame) -> DataFrame:
    """Return the latest version of each listing, with its first load time and load count.

    Postings without a URL are treated as separate listings, which also avoids null-key skew.
    """
    fallback_key = F.when(F.col("job_url").isNull(), F.col("posting_id"))
    return (
        raw.groupBy("job_url", fallback_key)
        .agg(
            _latest(F.struct("posting_id", "loaded_at", *posting_fields())).alias(
                "latest"
            ),
            F.min("loaded_at").alias("first_loaded_at"),
            F.count("*").alias("sightings"),
        )
        .select("first_loaded_at", "sightings", "latest.*")
        .select(
            "posting_id", "loaded_at", "first_loaded_at", "sightings", *POSTING_COLUMNS
        )
    )


def deduplicate_by_url(
    postings: DataFrame, seen_at_col: str, *tie_breakers: str
) -> DataFrame:
    """Return the posting fields and ``seen_at`` of the latest row for each non-null URL."""
    record = F.struct(*posting_fields(), F.col(seen_at_col).alias("seen_at"))
    return (
        postings.filter(F.col("job_url").isNotNull())
        .groupBy("job_url")
        .agg(F.max_by(record, F.struct(seen_at_col, *tie_breakers)).alias("newest"))
        .select("newest.*")
    )


def merge_listings(target: DataFrame, source: DataFrame) -> DataFrame:
    """Return the row to upsert and the merge ``outcome`` for each URL in ``source``.

    Both inputs must come from :func:`deduplicate_by_url`. A target row is replaced only if the
    source row is strictly newer.
    """
    old, new = F.col("old"), F.col("new")
    is_stale = new["seen_at"] <= old["seen_at"]
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(is_stale, "stale")
        .when(new.dropFields("seen_at") == old.dropFields("seen_at"), "refreshed")
        .otherwise("updated")
    )
    record = F.struct(*POSTING_COLUMNS, "seen_at")
    return (
        source.select("job_url", record.alias("new"))
        .join(target.select("job_url", record.alias("old")), "job_url", "left")
        .select(
            F.when(is_stale, old).otherwise(new).alias("merged"),
            outcome.alias("outcome"),
        )
        .select("merged.*", "outcome")
    )


def _build_slice_versions(snapshots: DataFrame) -> DataFrame:
    """Collapse consecutive rows with equal ``offer`` into versions per listing and slice."""
    slice_window = Window.partitionBy("job_url", "slice_no")
    time_window = slice_window.orderBy("loaded_at", "posting_id")
    is_change = ~F.col("offer").eqNullSafe(F.lag("offer").over(time_window))
    return (
        snapshots.withColumn("version_no", F.count_if(is_change).over(time_window))
        .groupBy("job_url", "slice_no", "version_no")
        .agg(
            F.first("offer").alias("offer"),
            F.min("loaded_at").alias("valid_from"),
            F.count("*").alias("sightings"),
        )
        .withColumn(
            "valid_to", F.lead("valid_from").over(slice_window.orderBy("version_no"))
        )
    )


def _merge_slice_versions(versions: DataFrame) -> DataFrame:
    """Renumber versions across a listing's slices and merge those that span a slice boundary."""
    versions = checkpoint(versions)
    window = Window.partitionBy("job_url").orderBy("slice_no")
    is_continued = (
        F.col("first_offer").eqNullSafe(F.lag("last_offer").over(window)).cast("int")
    )
    last_version_no = F.sum(F.col("versions") - is_continued).over(window)
    # Safe to broadcast: one row per listing and slice, so fewer rows than the number of skewed
    # listings plus shuffle partitions.
    slice_boundaries = (
        versions.groupBy("job_url", "slice_no")
        .agg(
            F.count("*").alias("versions"),
            F.min_by("offer", "version_no").alias("first_offer"),
            F.max_by("offer", "version_no").alias("last_offer"),
            F.min("valid_from").alias("begins_at"),
        )
        .select(
            "job_url",
            "slice_no",
            (last_version_no - F.col("versions")).alias("shift"),
            F.lead("begins_at").over(window).alias("next_begins_at"),
        )
    )
    return (
        versions.join(F.broadcast(slice_boundaries), ["job_url", "slice_no"])
        .groupBy("job_url", (F.col("version_no") + F.col("shift")).alias("version_no"))
        .agg(
            F.first("offer").alias("offer"),
            F.min("valid_from").alias("valid_from"),
            F.sum("sightings").alias("sightings"),
            F.max_by(F.coalesce("valid_to", "next_begins_at"), "slice_no").alias(
                "valid_to"
            ),
        )
    )


def build_listing_history(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each listing's title and pay.

    Most listings need a single window pass. A heavy-hitters sketch detects skewed listings, which
    hold more than one partition's share of all rows. These are range-partitioned into slices that
    are versioned independently and then merged.
    """
    offer = F.struct(*posting_fields(VERSIONED_FIELDS)).alias("offer")
    with_url = raw.filter(F.col("job_url").isNotNull())
    snapshots = with_url.select("job_url", "loaded_at", "posting_id", offer)

    skew_threshold = 1 / min(
        get_shuffle_partitions(raw.sparkSession), _MAX_SKEWED_LISTINGS
    )
    hot_urls = [
        row.job_url
        for row in heavy_hitters(with_url, "job_url", skew_threshold).collect()
    ]
    is_skewed = F.col("job_url").isin(hot_urls)

    unskewed = snapshots.filter(~is_skewed).withColumn("slice_no", F.lit(0))
    versions = _build_slice_versions(unskewed).drop("slice_no")
    if hot_urls:
        skewed = range_partition(
            snapshots.filter(is_skewed), ["job_url", "loaded_at", "posting_id"]
        )
        versions = versions.unionByName(
            _merge_slice_versions(_build_slice_versions(skewed))
        )
    version_no = F.col("version_no").cast("int")
    return versions.select(
        "job_url", version_no, "offer.*", "valid_from", "valid_to", "sightings"
    )


def count_open_listings_by_day(raw: DataFrame) -> DataFrame:
    """Count open, first-seen and last-seen listings per date and role.

    A listing is open from its first load date through its last. To avoid exploding listings into
    one row per day, each emits an open and a close event, and a running total gives the counts.
    """
    date_ranges = (
        raw.filter(F.col("job_url").isNotNull())
        .groupBy("job_url")
        .agg(
            _latest(title_category()).alias("title_category"),
            utc_date(F.min("loaded_at")).alias("opened"),
            utc_date(F.max("loaded_at")).alias("closed"),
        )
    )
    events = (
        date_ranges.selectExpr(
            "*", "stack(2, opened, 1, 0, closed, 0, 1) AS (day, new, gone)"
        )
        .groupBy("title_category", "day")
        .agg(F.sum("new").alias("new"), F.sum("gone").alias("gone"))
    )
    day_window = Window.partitionBy("title_category").orderBy("day")
    fill_end_date = F.coalesce(F.date_sub(F.lead("day").over(day_window), 1), "day")

    def count_on_event_day(count_col: str) -> Column:
        return F.when(F.col("market_date") == F.col("day"), F.col(count_col)).otherwise(
            0
        )

    return (
        events.withColumn(
            "staying", F.sum(F.col("new") - F.col("gone")).over(day_window)
        )
        .withColumn("until", fill_end_date)
        .withColumn("market_date", F.explode(F.sequence("day", "until")))
        .select(
            "market_date",
            "title_category",
            (F.col("staying") + count_on_event_day("gone")).alias("open_listings"),
            count_on_event_day("new").alias("first_seen"),
            count_on_event_day("gone").alias("last_seen"),
        )
        .filter(F.col("open_listings") > 0)
    )
