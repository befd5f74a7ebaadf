"""Registry of built-in queries, discovered from the public functions of each package's `queries` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

QUERY_PACKAGES = (
    "lake",
    "plans",
    "reporting",
    "service",
    "quality",
    "analytics",
    "streaming",
    "models",
)

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return all queries by name. Each takes a SparkSession and the directory of input tables."""
    modules = [
        import_module(f"tillhouse.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
