"""Column expressions for tokenizing and normalizing free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens_sql(column: str) -> str:
    """Return the SQL expression for :func:`tokens`, used as the first stage of a saved model."""
    return rf"""
        CASE WHEN `{column}` RLIKE r'\A\s++\z' THEN CAST(array() AS array<string>)
        ELSE split(lower(trim(TRAILING ' \t\n\u000B\u000C\r' FROM `{column}`)), r'\s') END
    """


def tokens(column: str = "description") -> Column:
    """Lowercase the text and split it on each ASCII whitespace character.

    Like MLlib's ``Tokenizer``, this keeps punctuation and leading or inner empty tokens, and drops
    trailing empty tokens. Unlike it, this is a plain expression independent of the JVM locale.
    """
    return F.expr(tokens_sql(column))


def terms(column: str = "description") -> Column:
    """Return the non-empty :func:`tokens`, preserving order and duplicates."""
    return F.array_remove(F.split(F.lower(column), r"\s"), "")


def is_blank(text: Column) -> Column:
    """Return true if the text is empty or contains only spaces, tabs and line breaks."""
    return text.rlike(r"\A[ \t\r\n]*+\z")


def folded(text: Column | str) -> Column:
    """Lowercase the text and trim spaces, returning null if the result is empty."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))


def split_distinct_items(text: Column | str) -> Column:
    """Split a comma-separated list into distinct items, normalized with :func:`folded`."""
    return F.array_distinct(F.array_compact(F.transform(F.split(text, ","), folded)))
