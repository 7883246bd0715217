"""Column expressions for extracting role and seniority from a free-text job title."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Role categories in priority order, for titles that match more than one.
CATEGORIES = ("Scientist", "Engineer", "Developer", "Analyst")
OTHER_CATEGORY = "Other"
SENIOR_KEYWORD = "senior"


def is_senior(title: Column | str = "title", keyword: str = SENIOR_KEYWORD) -> Column:
    """Return 1 if the title contains ``keyword`` as a case-insensitive substring, else 0."""
    return F.lower(title).contains(keyword.lower()).eqNullSafe(True).cast("int")


def title_category(
    title: Column | str = "title", categories: Sequence[str] = CATEGORIES
) -> Column:
    """Return the first of ``categories`` that the title contains, ignoring case, else ``Other``."""
    matches = [
        F.when(F.lower(title).contains(category.lower()), category)
        for category in categories
    ]
    return F.coalesce(*matches, F.lit(OTHER_CATEGORY))
