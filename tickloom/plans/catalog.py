"""Look up queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "ingest",
    "metrics",
    "store",
    "streams",
    "observers",
    "audits",
    "analytics",
    "learning",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each area's ``queries`` module, keyed by name."""
    modules = [import_module(f"{__package__}.{area}.queries") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_duckdb_sql(name: str) -> str | None:
    """Load the independent DuckDB SQL implementation used to validate a query, or return None if there is none.

    Reads ``<name>.sql`` from the query's package and recursively expands ``{{other}}`` references to other SQL files.
    """
    candidate_paths = (
        resources.files(__package__) / area / f"{name}.sql" for area in AREAS
    )
    sql = next(
        (
            path.read_text(encoding="utf-8")
            for path in candidate_paths
            if path.is_file()
        ),
        None,
    )
    return sql and re.sub(
        r"\{\{(\w+)\}\}", lambda match: "(\n" + load_duckdb_sql(match[1]) + ")", sql
    )
