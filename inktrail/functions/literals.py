"""Helpers for embedding small values in a query plan as literals."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def typed_literal(value: Any, ddl: str) -> Column:
    """Convert a list or dict to one literal of type ``ddl``, avoiding an expression per element."""
    return F.from_json(F.lit(json.dumps(value)), ddl)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame that can be read without a Python worker. ``schema`` is DDL."""
    inlined = F.inline(typed_literal(rows, f"array<struct<{schema}>>"))
    return spark.range(1, numPartitions=1).select(inlined)


def sql_string_literal(text: str) -> str:
    """Return a SQL expression for ``text``, hex-encoded so that no character needs escaping."""
    return f"string(X'{text.encode().hex()}')"
