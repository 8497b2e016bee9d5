"""Catalog of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_QUERY_MODULES = (
    "dumps upkeep weighted topics histories network streams estimates learned".split()
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Find the query modules' public functions that are annotated to return a DataFrame."""
    modules = (
        import_module(f"{__package__}.{module_name}") for module_name in _QUERY_MODULES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function, eval_str=True).return_annotation is DataFrame
    }
