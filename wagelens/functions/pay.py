"""Column expressions for normalizing an advertised pay range to a yearly salary."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Annual hours for a 40-hour week, and the threshold below which pay is assumed to be hourly.
HOURS_PER_YEAR = 40 * 52
HOURLY_PAY_THRESHOLD = 1000


def nan_to_null(column: str) -> Column:
    """Replace NaN with null. Spark sorts NaN above every number, so it must not propagate."""
    return F.when(~F.isnan(column), F.col(column))


def is_finite(amount: Column) -> Column:
    """Return true for finite values, using a range check to allow predicate pushdown."""
    return (amount > -math.inf) & (amount < math.inf)


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(F.col(column)), F.col(column))


def to_int_or_null(number: Column) -> Column:
    """Cast a double to int, returning null if it has a fractional part or overflows."""
    return F.when(number == F.rint(number), number.try_cast("int"))


def has_pay_range() -> Column:
    """Return true if both bounds of the pay range are finite; otherwise false or null."""
    return is_finite(F.col("min_amount")) & is_finite(F.col("max_amount"))


def has_amount_below(hourly_threshold: float = HOURLY_PAY_THRESHOLD) -> Column:
    """Return true if either pay bound is finite and below ``hourly_threshold``; never null."""
    lowest_amount = F.least(finite_or_null("min_amount"), finite_or_null("max_amount"))
    return F.coalesce(lowest_amount < hourly_threshold, F.lit(False))


def is_hourly(hourly_threshold: float = HOURLY_PAY_THRESHOLD) -> Column:
    """Return true if pay is labelled hourly or is below ``hourly_threshold``; never null.

    The threshold check is needed because job boards often mislabel the pay interval.
    """
    return has_amount_below(hourly_threshold) | F.col("pay_interval").eqNullSafe(
        "hourly"
    )


def yearly_factor(
    hours_per_year: float = HOURS_PER_YEAR,
    hourly_threshold: float = HOURLY_PAY_THRESHOLD,
) -> Column:
    """Return the multiplier that annualizes pay. Non-hourly pay is assumed to be yearly."""
    return F.when(is_hourly(hourly_threshold), hours_per_year).otherwise(1)


def pay_midpoint() -> Column:
    """Return the midpoint of the advertised range, in its original pay interval."""
    return (F.col("min_amount") + F.col("max_amount")) / 2


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount to the nearest cent so that floating-point error cannot break ties."""
    return F.round(amount, 2)
