"""Registry of queries by name. Each query takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "plans",
    "sources",
    "quality",
    "changes",
    "reports",
    "analytics",
    "streaming",
    "models",
)

Query = Callable[[SparkSession, str], DataFrame]


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a ``queries`` module, keyed by name."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all packages, keyed by name."""
    modules = [import_module(f"curbside.{package}.queries") for package in PACKAGES]
    return {
        name: query
        for module in modules
        for name, query in get_module_queries(module).items()
    }
