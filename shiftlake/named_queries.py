"""Discover the named queries and load their reference SQL.

A named query is a public function in a package's ``queries`` module. It takes a session and a
directory of input tables, and returns a DataFrame. If its result can be specified exactly, the
package includes ``sql/<name>.sql``, a plain DuckDB statement the tests validate the query against.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

PACKAGES = (
    "ingestion",
    "warehouse",
    "plans",
    "reporting",
    "trends",
    "audits",
    "modeling",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    modules = [
        importlib.import_module(f"shiftlake.{package}.queries") for package in PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_sql(query: Query) -> str | None:
    """Return the reference SQL, which reads views named after the input tables, or None."""
    package = query.__module__.rpartition(".")[0]
    sql_file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return with_shared_ctes(sql_file.read_text("utf-8")) if sql_file.is_file() else None


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs, such as ``staffing`` and ``fact``, to the statement."""
    shared_ctes = (resources.files("shiftlake") / "sql" / "shared_terms.sql").read_text(
        "utf-8"
    )
    return f"{shared_ctes}\nSELECT * FROM (\n{statement})"
