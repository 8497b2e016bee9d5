"""Helpers for quoting column names and avoiding name collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name`` until it matches no column in ``dfs``, ignoring case."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def quote_identifier(name: str) -> str:
    """Quote a column name so that Spark treats dots and backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"
