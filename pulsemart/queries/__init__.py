"""Query functions that take a SparkSession and a data directory and return a DataFrame.

These predefined queries expose every library result to notebooks and ``python -m pulsemart query``.
Intermediate tables are written to scratch storage. Each module has a ``*_sql`` counterpart with an
independent DuckDB SQL reference implementation, and the tests compare the two.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "answers",
    "files",
    "quality",
    "star",
    "reports",
    "analytics",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the topic modules, keyed by name."""
    modules = [importlib.import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
