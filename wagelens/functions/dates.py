"""Date helpers whose results do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
_SECONDS_PER_DAY = 24 * 60 * 60


def parse_iso_date(column: str = "date_posted") -> Column:
    """Parse a date in strict yyyy-MM-dd format, returning null for invalid input."""
    return F.when(
        F.col(column).rlike(_ISO_DATE_PATTERN), F.col(column).try_cast("date")
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month of a timestamp as a yyyymm integer."""
    return F.year(utc_date(timestamp)) * 100 + F.month(utc_date(timestamp))
