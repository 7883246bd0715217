"""Company entity resolution, watchlist matching, pay rankings and outlier detection."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wagelens.functions.postings import is_remote
from wagelens.functions.text import folded
from wagelens.operators.components import connected_components
from wagelens.operators.distribution import join_summary
from wagelens.operators.quantiles import Distribution
from wagelens.operators.reports import order_by_salary_desc, count_and_mean
from wagelens.operators.substrings import join_contained
from wagelens.workspace import checkpoint


def watchlist_counts(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Count postings, remote postings and matching company names per watchlist employer.

    Matching is done once per distinct company name, not once per posting.
    """
    companies = raw.groupBy("company").agg(
        F.lower("company").alias("name"),
        F.count("*").alias("postings"),
        F.count_if(is_remote()).alias("remote_postings"),
    )
    watchlist = aliases.filter(F.col("employer").isNotNull())
    fragments = watchlist.filter(F.col("name_fragment") != "").select(
        "employer", F.lower("name_fragment").alias("fragment")
    )
    matches = join_contained(companies, "name", fragments.distinct(), "fragment")
    return (
        matches.select("employer", "company", "postings", "remote_postings")
        .unionByName(watchlist.select("employer"), allowMissingColumns=True)
        .distinct()
        .groupBy("employer")
        .agg(
            F.zeroifnull(F.sum("postings")).alias("postings"),
            F.zeroifnull(F.sum("remote_postings")).alias("remote_postings"),
            F.count("company").alias("companies"),
        )
    )


def top_per_market(curated: DataFrame, limit: int = 5) -> DataFrame:
    """Return the highest-paying companies for each role and location.

    Spark applies the rank limit in each task before the shuffle, so large markets don't cause skew.
    """
    market_window = Window.partitionBy("location", "title_category").orderBy(
        *order_by_salary_desc("company")
    )
    return (
        curated.groupBy("location", "title_category", "company")
        .agg(*count_and_mean())
        .withColumn("pay_rank", F.row_number().over(market_window))
        .filter(F.col("pay_rank") <= limit)
    )


def pay_outliers(
    curated: DataFrame, excluded: Sequence[str], iqr_multiplier: float = 1.5
) -> DataFrame:
    """Return companies with a mean salary over ``iqr_multiplier`` IQRs below Q1 or above Q3."""
    companies = checkpoint(curated.groupBy("company").agg(*count_and_mean()))
    means = Distribution(
        companies.withColumn("market", F.lit("all")), ["market"], "average_salary"
    )
    quartiles = means.percentiles({"lower": 0.25, "upper": 0.75}).first()
    q1, q3 = (quartiles["lower"], quartiles["upper"]) if quartiles else (0.0, 0.0)
    mean = F.col("average_salary")
    margin = iqr_multiplier * (q3 - q1)
    direction = F.when(mean > q3 + margin, "high").when(mean < q1 - margin, "low")
    return companies.withColumns(
        {"direction": direction, "already_excluded": F.col("company").isin(*excluded)}
    ).filter(F.col("direction").isNotNull())


def group_company_identities(raw: DataFrame) -> DataFrame:
    """Group company names that are transitively linked by normalized name or company URL.

    Names that share a URL are linked to the minimum name, which yields the same components as
    linking every pair. Each group is named after its member with the most postings.
    """
    company_counts = checkpoint(
        raw.groupBy("company", "company_url")
        .agg(F.count("*").alias("postings"), folded("company").alias("node"))
        .filter(F.col("node").isNotNull())
    )
    url_nodes = company_counts.filter(F.col("company_url") != "").select(
        "company_url", "node"
    )
    url_summary = url_nodes.groupBy("company_url").agg(
        F.min("node").alias("least"), F.count("*").alias("names")
    )
    edges = join_summary(
        url_nodes, url_summary, ["company_url"], "names", spread_by="node"
    )

    members = checkpoint(
        company_counts.groupBy("company", "node")
        .agg(F.sum("postings").alias("postings"))
        .join(connected_components(edges, "node", "least"), "node", "left")
        .select(
            "company", "postings", F.coalesce("component", "node").alias("component")
        )
    )
    groups = members.groupBy("component").agg(
        F.min_by("company", F.struct(-F.col("postings"), "company")).alias(
            "group_name"
        ),
        F.count("*").alias("group_size"),
        F.sum("postings").alias("group_postings"),
    )
    grouped = join_summary(
        members, groups, ["component"], "group_size", spread_by="company"
    )
    return grouped.select("company", "group_name", "group_size", "group_postings")
