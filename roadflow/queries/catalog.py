"""Registry of queries by name, with their independent SQL reference implementations."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from roadflow.queries import (
    dashboard,
    history,
    ingest,
    lake,
    models,
    publishing,
    sensors,
    streams,
    traffic,
)

Query = Callable[[SparkSession, str], DataFrame]

_SQL_DIR = files("roadflow.queries") / "sql"


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            lake,
            publishing,
            dashboard,
            history,
            traffic,
            sensors,
            models,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_definitions() -> dict[str, str]:
    """Return the DuckDB statements keyed by query name. They read from views named after the exported tables."""
    shared_ctes = _read_sql_files(_SQL_DIR / "shared")
    return {
        name: _prepend_shared_ctes(sql, shared_ctes)
        for name, sql in _read_sql_files(_SQL_DIR).items()
    }


def _read_sql_files(directory) -> dict[str, str]:
    return {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8")
        for entry in directory.iterdir()
        if entry.name.endswith(".sql")
    }


def _prepend_shared_ctes(sql: str, shared_ctes: dict[str, str]) -> str:
    ctes = [
        f"{name} AS (\n{_prepend_shared_ctes(cte_sql, shared_ctes)})"
        for name, cte_sql in sorted(shared_ctes.items())
        if re.search(rf"\b(FROM|JOIN) {name}\b", sql)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})\n" if ctes else sql
