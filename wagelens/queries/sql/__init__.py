"""DuckDB SQL reference implementations of the exact (non-approximate) queries.

These statements favour clarity over performance, and the tests compare the Spark results against
them. They expect the input tables as views. ``$name`` expands to the statement in ``name.sql``.
"""

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load the SQL for ``name``, recursively inlining referenced statements as subqueries."""
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$([a-z_]+)", lambda match: f"({load_statement(match[1])})", sql)
