"""Registry of predefined queries by name. Each takes a SparkSession and the input data directory."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_PACKAGES = (
    "plans",
    "etl",
    "quality",
    "warehouse",
    "analyses",
    "dashboard",
    "incremental",
    "streaming",
    "learning",
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        import_module(f"tillstar.{package}.queries") for package in _PACKAGES
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
