"""Curate raw postings: annualize pay, classify role and seniority, and fill in missing values.

Curation is one filter and one projection, so it needs no shuffle and also supports streaming.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wagelens.functions import pay, titles
from wagelens.functions.postings import posting_fields, site_or_unknown
from wagelens.schema import (
    CURATED_POSTINGS_SCHEMA,
    SOURCE_KEY_BY_COLUMN,
    POSTING_SCHEMA,
    SALARY,
)

# Default values for fields that are null in the raw posting.
DEFAULTS = {
    "location": "San Francisco, CA",
    "job_type": "fulltime",
    "date_posted": "2024-02-10",
    "is_remote": False,
    "num_urgent_words": 0,
}

# Companies whose advertised pay is known to be implausible.
EXCLUDED_COMPANIES = ("Prophecy Games", "Exhibit Experience", "Trucadence LLC")


@dataclass(frozen=True)
class CurationRules:
    """Configurable business rules for curation."""

    hours_per_year: float = pay.HOURS_PER_YEAR
    hourly_below: float = pay.HOURLY_PAY_THRESHOLD
    senior_word: str = titles.SENIOR_KEYWORD
    categories: Sequence[str] = titles.CATEGORIES
    defaults: Mapping[str, object] = field(default_factory=DEFAULTS.copy)
    excluded_companies: Sequence[str] = EXCLUDED_COMPANIES

    def requirements(self) -> dict[str, Column]:
        """Return the conditions a raw posting must satisfy, keyed by rejection reason."""
        return {
            "no_salary": pay.has_pay_range(),
            "no_description": F.col("description").isNotNull(),
            "no_company": F.col("company").isNotNull(),
            "excluded_company": ~F.col("company").isin(*self.excluded_companies),
        }

    def yearly_factor(self) -> Column:
        return pay.yearly_factor(self.hours_per_year, self.hourly_below)


STANDARD_RULES = CurationRules()


def cast_posting_fields(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast postings from an external source to the 17-field posting schema.

    Missing fields and values that cannot be cast become null. Other columns are dropped unless they
    are listed in ``keep``. A field that already has the target type remains a plain column
    reference, which preserves predicate pushdown.
    """

    def source_column(name: str) -> Column:
        matching_keys = [
            key
            for key in (name, SOURCE_KEY_BY_COLUMN[name])
            if key in documents.columns
        ]
        return F.col(matching_keys[0]) if matching_keys else F.lit(None)

    typed_columns = [
        source_column(f.name).try_cast(f.dataType).alias(f.name) for f in POSTING_SCHEMA
    ]
    return documents.select(*keep, *typed_columns)


def conform_to_schema(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Apply :func:`cast_posting_fields` and replace NaN amounts with null."""
    return cast_posting_fields(documents, keep).select(*keep, *posting_fields())


def curate(
    raw: DataFrame,
    rules: CurationRules = STANDARD_RULES,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Filter to postings usable for salary analysis and derive their curated columns.

    ``keep`` lists additional passthrough columns. They are evaluated on the raw row, before
    defaults are applied.
    """
    derived = {
        name: F.coalesce(name, F.lit(value)) for name, value in rules.defaults.items()
    }
    derived[SALARY] = pay.pay_midpoint() * rules.yearly_factor()
    derived["is_senior"] = titles.is_senior("title", rules.senior_word)
    derived["title_category"] = titles.title_category("title", rules.categories)
    columns = [
        derived.get(name, F.col(name)).alias(name)
        for name in CURATED_POSTINGS_SCHEMA.names
    ]
    return raw.filter(reduce(and_, rules.requirements().values())).select(
        *columns, *keep
    )


def annualize_pay(raw: DataFrame, rules: CurationRules = STANDARD_RULES) -> DataFrame:
    """Annualize the pay range of every posting, including those that curation would reject."""
    factor = rules.yearly_factor()
    return raw.select(
        "posting_id",
        pay.is_hourly(rules.hourly_below).alias("is_hourly"),
        (pay.finite_or_null("min_amount") * factor).alias("min_yearly"),
        (pay.finite_or_null("max_amount") * factor).alias("max_yearly"),
        F.when(pay.has_pay_range(), pay.pay_midpoint() * factor).alias(SALARY),
    )


def classify_titles(raw: DataFrame, rules: CurationRules = STANDARD_RULES) -> DataFrame:
    """Return each distinct title with its seniority, role category and posting count."""
    return (
        raw.filter(F.col("title").isNotNull())
        .groupBy("title")
        .agg(
            titles.is_senior("title", rules.senior_word).alias("is_senior"),
            titles.title_category("title", rules.categories).alias("title_category"),
            F.count("*").alias("postings"),
        )
    )


def funnel(raw: DataFrame, rules: CurationRules = STANDARD_RULES) -> DataFrame:
    """Count postings per board by curation outcome: ``kept`` or the first rejection reason."""
    failures = [
        F.when(~condition.eqNullSafe(True), name)
        for name, condition in rules.requirements().items()
    ]
    outcome = F.coalesce(*failures, F.lit("kept"))
    needs_default = reduce(
        or_, (F.col(name).isNull() for name in rules.defaults), F.lit(False)
    )
    site_share = F.col("postings") / F.sum("postings").over(Window.partitionBy("site"))
    return (
        raw.select(
            site_or_unknown(), outcome.alias("outcome"), needs_default.alias("has_gap")
        )
        .groupBy("site", "outcome")
        .agg(
            F.count("*").alias("postings"),
            F.count_if((F.col("outcome") == "kept") & F.col("has_gap")).alias(
                "filled_postings"
            ),
        )
        .select(
            "site",
            "outcome",
            "postings",
            site_share.alias("site_share"),
            "filled_postings",
        )
    )
