"""Predefined queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries that run a job write its tables to a new path in the shared directory and read them back.
Where a query can be expressed in plain SQL, a ``.sql`` file of the same name in its package provides a
DuckDB reference implementation, which the tests compare the query against.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every subpackage's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{package.name}.queries")
        for package in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return a query's reference SQL, or None if it has none. The SQL reads views named after the input tables."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    if not sql_path.is_file():
        return None
    shared_sql = (resources.files(__name__) / "shared_definitions.sql").read_text()
    return f"{shared_sql}SELECT * FROM (\n{sql_path.read_text()})"
