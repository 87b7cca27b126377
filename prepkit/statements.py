"""Reference SQL queries that define the expected output of the exact reports.

The queries are unoptimized specifications written for DuckDB, and the tests compare each report
with the query of the same name. Source tables must be registered under their own names.
Within a query, ``$name`` references another query as a subquery.
"""

import re
from functools import cache
from importlib.resources import files

_PACKAGES = ("prepkit.plans", "prepkit.streaming")


@cache
def _load_sql_templates() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in (files(package) / "sql").iterdir()
    }


def expand_references(sql: str) -> str:
    """Recursively replace each ``$name`` in ``sql`` with the named query as a subquery."""
    return re.sub(
        r"\$([a-z_]+)",
        lambda match: f"(\n{expand_references(_load_sql_templates()[match[1]])})",
        sql,
    )


def load_statements() -> dict[str, str]:
    """Return all queries by name, with references expanded."""
    return {
        name: expand_references(template)
        for name, template in _load_sql_templates().items()
    }
