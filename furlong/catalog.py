"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "sources",
    "ingest",
    "cleaning",
    "plans",
    "audits",
    "analytics",
    "graphs",
    "models",
    "streaming",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of all ``queries`` modules by name. Each takes a session and a data directory."""
    modules = [import_module(f"furlong.{package}.queries") for package in _PACKAGES]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
