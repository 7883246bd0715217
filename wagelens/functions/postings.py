"""Row-level predicates and projections on raw postings, used by the reports."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from wagelens.functions.pay import nan_to_null
from wagelens.schema import AMOUNT_COLUMNS, POSTING_COLUMNS

# Minimum yearly and hourly pay for a full-time posting to count as relevant.
MIN_RELEVANT_YEARLY_PAY = 100_000
MIN_RELEVANT_HOURLY_PAY = 50


def is_remote() -> Column:
    """Return true if the posting is flagged as remote. A null flag counts as not remote."""
    return F.col("is_remote").eqNullSafe(True)


def is_relevant(
    min_yearly_pay: float = MIN_RELEVANT_YEARLY_PAY,
    min_hourly_pay: float = MIN_RELEVANT_HOURLY_PAY,
) -> Column:
    """Return true if a full-time posting's minimum pay meets its stated interval's threshold."""
    interval = F.col("pay_interval")
    min_amount = F.col("min_amount")
    meets_yearly_min = (interval == "yearly") & (min_amount >= min_yearly_pay)
    meets_hourly_min = (interval == "hourly") & (min_amount >= min_hourly_pay)
    return (
        (F.col("job_type") == "fulltime")
        & ~F.isnan(min_amount)
        & (meets_yearly_min | meets_hourly_min)
    )


def company_contains_any(substrings: Sequence[str]) -> Column:
    """Return true if the company contains any substring, ignoring case and word boundaries."""
    matches = (
        F.lower("company").contains(substring.lower()) for substring in substrings
    )
    return reduce(or_, matches, F.lit(False))


def site_or_unknown() -> Column:
    """Return the job board as a non-null grouping key, defaulting to ``unknown``."""
    return F.coalesce("site", F.lit("unknown")).alias("site")


def posting_fields(columns: Sequence[str] = POSTING_COLUMNS) -> list[Column]:
    """Return the given posting columns, replacing NaN amounts with null."""
    return [
        nan_to_null(name).alias(name) if name in AMOUNT_COLUMNS else F.col(name)
        for name in columns
    ]
