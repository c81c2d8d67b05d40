"""Predefined queries. Each takes a SparkSession and the location of a warehouse or plain table directory.

Queries never modify that location. Those that run a job are dry runs: they execute it on a scratch branch and return
what the job wrote.

Where a result can be expressed in SQL, a constant next to the query holds a DuckDB reference implementation, written
for clarity rather than scale. The tests compare the two results.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_HELPER_MODULES = ("inputs", "subqueries")


def discover_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    module_names = (
        info.name
        for info in pkgutil.iter_modules(__path__)
        if info.name not in _HELPER_MODULES
    )
    modules = (importlib.import_module(f"{__name__}.{name}") for name in module_names)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
