"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from wagelens.queries import (
    companies,
    curation,
    discovery,
    features,
    ingest,
    listings,
    market,
    models,
    reports,
    salaries,
    search,
    streams,
)

TOPICS = (
    ingest,
    curation,
    reports,
    search,
    listings,
    market,
    companies,
    salaries,
    features,
    models,
    discovery,
    streams,
)

Query = Callable[..., DataFrame]


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def all_queries() -> dict[str, Query]:
    return {
        name: query
        for module in TOPICS
        for name, query in discover_queries(module).items()
    }
