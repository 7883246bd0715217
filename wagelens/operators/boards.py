"""Job board comparisons and vacancy tracking across boards and reposts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelens.functions.dates import parse_iso_date, utc_date
from wagelens.functions.pay import has_pay_range
from wagelens.functions.postings import is_relevant, is_remote, site_or_unknown
from wagelens.functions.text import folded
from wagelens.operators.distribution import join_summary
from wagelens.operators.quantiles import Distribution
from wagelens.workspace import checkpoint

VACANCY_KEY = ("company", "title", "location")


def _with_vacancy_key(raw: DataFrame, *keep: Column | str) -> DataFrame:
    """Select the normalized vacancy key and ``keep`` columns, dropping rows with a null key."""
    normalized = raw.select(*(folded(name).alias(name) for name in VACANCY_KEY), *keep)
    return normalized.dropna(subset=list(VACANCY_KEY))


def board_sizes(raw: DataFrame) -> DataFrame:
    """Count postings and distinct listings per board. A difference indicates duplicate loads."""
    return raw.groupBy(site_or_unknown()).agg(
        F.count("*").alias("postings"), F.count_distinct("job_url").alias("listings")
    )


def compare_boards(raw: DataFrame) -> DataFrame:
    """Compute volume, pay disclosure, remote share, relevance and median load delay per board."""

    def share(condition: Column) -> Column:
        return F.count_if(condition) / F.count("*")

    board_stats = raw.groupBy(site_or_unknown()).agg(
        F.count("*").alias("postings"),
        F.count_distinct("job_url").alias("listings"),
        F.count_distinct("company").alias("companies"),
        share(has_pay_range()).alias("pay_share"),
        share(is_remote()).alias("remote_share"),
        share(is_relevant()).alias("relevant_share"),
    )
    delay = F.datediff(utc_date("loaded_at"), parse_iso_date()).alias("delay")
    delays = Distribution(raw.select(site_or_unknown(), delay), ["site"], "delay")
    medians = delays.percentiles({"median_delay_days": 0.5}).drop("group_size")
    return board_stats.join(medians, "site", "left")


def board_overlap(raw: DataFrame) -> DataFrame:
    """For each ordered pair of boards, count the first board's vacancies also on the second.

    Vacancies are pre-aggregated by the set of boards that list them, so only those few sets are
    exploded into board pairs.
    """
    board_sets = checkpoint(
        _with_vacancy_key(raw.filter(F.col("site").isNotNull()), "site")
        .groupBy(*VACANCY_KEY)
        .agg(F.sort_array(F.collect_set("site")).alias("sites"))
        .groupBy("sites")
        .agg(F.count("*").alias("vacancies"))
    )
    per_board = board_sets.withColumn("site", F.explode("sites"))
    all_boards = per_board.agg(F.collect_set("site")).scalar()
    is_shared = F.array_contains("sites", F.col("other_site"))
    return (
        per_board.withColumn("boards", all_boards)
        .withColumn("other_site", F.explode("boards"))
        .filter(F.col("site") != F.col("other_site"))
        .groupBy("site", "other_site")
        .agg(
            F.sum("vacancies").alias("vacancies"),
            F.sum(F.when(is_shared, F.col("vacancies")).otherwise(0)).alias(
                "shared_vacancies"
            ),
        )
        .withColumn("shared_share", F.col("shared_vacancies") / F.col("vacancies"))
    )


def hiring_episodes(raw: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Sessionize each vacancy's postings into episodes, splitting on gaps over ``max_gap_days``.

    The window runs over distinct dates, so partition size is bounded by the date range regardless
    of posting volume. Postings are joined back only to compute the counts.
    """
    dated = _with_vacancy_key(raw, parse_iso_date().alias("day"), "job_url").filter(
        F.col("day").isNotNull()
    )
    daily_url_counts = checkpoint(dated.groupBy(*VACANCY_KEY, "day", "job_url").count())

    vacancy_window = Window.partitionBy(*VACANCY_KEY).orderBy("day")
    gap = F.datediff("day", F.lag("day").over(vacancy_window))
    episode_start = F.when(gap.isNull() | (gap > max_gap_days), F.col("day"))
    episode_days = (
        daily_url_counts.groupBy(*VACANCY_KEY, "day")
        .agg(F.count("*").alias("urls"))
        .withColumn("first_posted", F.max(episode_start).over(vacancy_window))
    )
    return (
        join_summary(
            daily_url_counts,
            episode_days,
            [*VACANCY_KEY, "day"],
            "urls",
            spread_by="job_url",
        )
        .groupBy(*VACANCY_KEY, "first_posted")
        .agg(
            F.max("day").alias("last_posted"),
            F.sum("count").alias("postings"),
            F.count_distinct("job_url").alias("listings"),
        )
    )
