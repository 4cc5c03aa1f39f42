"""Discover the built-in queries by name and load their reference SQL."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = ("alerting", "ingest", "windows", "rules", "feed", "sensors", "learning")

_USES_PATTERN = re.compile(r"^-- Uses: (.+)$", re.MULTILINE)


def all_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    modules = [import_module(f"airwarden.plans.{area}.queries") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for `query`, or None if it has no SQL file.

    The SQL reads from views named after the tables. Dependencies listed after `-- Uses:` are
    loaded from `common` and prepended as CTEs. The SQL files exist only in the source tree and
    are not installed with the package.
    """
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    if not sql_path.is_file():
        return None
    statement = sql_path.read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_dependencies(statement: str) -> dict[str, str]:
    """Recursively load the shared CTEs that a statement uses, in dependency order."""
    ctes = {}
    for line in _USES_PATTERN.findall(statement):
        for name in line.split(", "):
            sql_path = resources.files("airwarden.plans.common") / f"{name}.sql"
            sql = sql_path.read_text(encoding="utf-8")
            ctes |= {**_resolve_dependencies(sql), name: sql}
    return ctes
