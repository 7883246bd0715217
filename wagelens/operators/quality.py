"""Data quality checks for raw postings: validation rules and field profiling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from wagelens.functions import pay
from wagelens.functions.dates import parse_iso_date, utc_date
from wagelens.functions.postings import site_or_unknown
from wagelens.functions.text import is_blank
from wagelens.schema import AMOUNT_COLUMNS, POSTING_SCHEMA

_DIGEST_LENGTH = 64


def validation_rules() -> dict[str, Column]:
    """Map each rule name to the condition that is true when a raw posting violates it."""
    min_pay = pay.finite_or_null("min_amount")
    max_pay = pay.finite_or_null("max_amount")
    interval = F.col("pay_interval")
    return {
        "missing_url": F.col("job_url").isNull() | (F.col("job_url") == ""),
        "bad_date": F.col("date_posted").isNotNull() & parse_iso_date().isNull(),
        "future_date": parse_iso_date() > utc_date("loaded_at"),
        "half_range": min_pay.isNull() != max_pay.isNull(),
        "swapped_range": min_pay > max_pay,
        "nonpositive_pay": F.least(min_pay, max_pay) <= 0,
        "assumed_hourly": pay.has_amount_below() & ~interval.eqNullSafe("hourly"),
        "unconverted_interval": ~interval.isin("yearly", "hourly"),
        "foreign_currency": F.col("currency") != "USD",
    }


def find_violations(raw: DataFrame) -> DataFrame:
    """Return one row per posting and violated rule."""
    violations = F.array(
        *(F.when(cond, name) for name, cond in validation_rules().items())
    )
    flagged = raw.select("posting_id", F.explode(violations).alias("rule_name"))
    return flagged.filter(F.col("rule_name").isNotNull())


def _profiled_value(field: StructField) -> Column:
    """Build a ``(field_name, value, is_blank)`` struct, with the value as a compact string.

    Long strings are replaced by their SHA-256 digest, so full descriptions can be compared without
    being shuffled. Adding zero to an amount normalizes negative zero.
    """
    value, blank = F.col(field.name), F.lit(False)
    if field.dataType == StringType():
        blank = is_blank(value)
        value = F.when(F.octet_length(value) < _DIGEST_LENGTH, value).otherwise(
            F.sha2(value, 256)
        )
    elif field.name in AMOUNT_COLUMNS:
        value = pay.nan_to_null(field.name) + 0.0
    name = F.lit(field.name).alias("field_name")
    return F.struct(name, value.cast("string").alias("value"), blank.alias("is_blank"))


def profile_fields(raw: DataFrame) -> DataFrame:
    """Compute exact null, blank and distinct counts per site and posting field."""

    def count_postings_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("uses")).otherwise(0))

    return (
        raw.select(
            site_or_unknown(), F.inline(F.array(*map(_profiled_value, POSTING_SCHEMA)))
        )
        .groupBy("site", "field_name", "value", "is_blank")
        .agg(F.count("*").alias("uses"))
        .groupBy("site", "field_name")
        .agg(
            F.sum("uses").alias("postings"),
            count_postings_if(F.col("value").isNull()).alias("null_count"),
            count_postings_if(F.col("is_blank")).alias("blank_count"),
            F.count("value").alias("distinct_count"),
        )
    )
