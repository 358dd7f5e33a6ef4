"""Query discovery for the command-line interface."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = (
    "sources",
    "quality",
    "sales",
    "reviews",
    "customers",
    "delivery",
    "catalog",
    "plans",
    "models",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every ``queries`` module's public functions by name. Each takes a SparkSession and a data directory."""
    modules = [
        importlib.import_module(f"cartloom.{package}.queries") for package in PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
