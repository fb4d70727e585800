"""Registry of built-in queries. Each takes a session and an input table directory, and returns a DataFrame."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "ingest",
    "marts",
    "peers",
    "plans",
    "star",
    "reports",
    "ml",
    "profiling",
    "quality",
    "streaming",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of each area's `queries` module, keyed by name."""
    modules = (importlib.import_module(f"peerlens.{area}.queries") for area in AREAS)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
