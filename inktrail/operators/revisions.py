"""Flatten nested page histories to one row per revision, reading only the requested fields."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.functions.times import utc_instant
from inktrail.scratch import with_pushdown_barrier
from inktrail.sources.schemas import REVISION, SENTINEL


def _array_lag_sql(field: str, steps: int = 1, start: str = "NULL") -> str:
    padded = f"concat(array_repeat({start}, {steps}), p_revisions.{field})"
    return f"slice({padded}, 1, size(p_revisions.{field}))"


def _array_lead_sql(field: str) -> str:
    return f"slice(p_revisions.{field}, 2, size(p_revisions.{field}))"


def known_size(stored_size: Column) -> Column:
    """Return the stored text size, or null if it is missing or a sentinel."""
    return F.when(stored_size >= 0, stored_size)


def _size_delta(stored_size: Column, previous_size: Column) -> Column:
    return known_size(stored_size) - known_size(previous_size)


def _valid_parent_id(stored_parent: Column) -> Column:
    return F.when(stored_parent != SENTINEL, stored_parent)


# Array expressions with one element per revision. Lag and lead columns shift the same arrays.
_ARRAY_COLUMNS = {
    "r_id": "p_revisions.r_id",
    "stored_parent": "p_revisions.r_parent_id",
    "stored_time": "p_revisions.r_timestamp",
    "name": "p_revisions.r_contributor.r_username",
    "id": "p_revisions.r_contributor.r_contributor_id",
    "ip": "p_revisions.r_contributor.r_contributor_ip",
    "comment": "p_revisions.r_comment",
    "text_id": "p_revisions.r_text.r_text_id",
    "stored_size": "p_revisions.r_text.r_text_bytes",
    "sha1": "p_revisions.r_sha1",
    "previous_r_id": _array_lag_sql("r_id"),
    "previous_time": _array_lag_sql("r_timestamp"),
    "previous_name": _array_lag_sql("r_contributor.r_username"),
    "previous_ip": _array_lag_sql("r_contributor.r_contributor_ip"),
    "previous_size": _array_lag_sql("r_text.r_text_bytes", start="0L"),
    "previous_sha1": _array_lag_sql("r_sha1"),
    "second_previous_sha1": _array_lag_sql("r_sha1", steps=2),
    "next_sha1": _array_lead_sql("r_sha1"),
}

# Maps each derived column to its function and its inputs from ``_ARRAY_COLUMNS``.
_DERIVED_COLUMNS: dict[str, tuple[Callable[..., Column], tuple[str, ...]]] = {
    "parent_id": (_valid_parent_id, ("stored_parent",)),
    "edited_at": (utc_instant, ("stored_time",)),
    "previous_edited_at": (utc_instant, ("previous_time",)),
    "size": (known_size, ("stored_size",)),
    "size_change": (_size_delta, ("stored_size", "previous_size")),
}


def revision_count() -> Column:
    """Count a page's revisions, reading only the narrowest field."""
    return F.size("p_revisions.r_id").cast("bigint")


def revision_field_arrays() -> list[Column]:
    """Return one array column per field of ``p_revisions``."""
    return [F.col(f"p_revisions.{name}").alias(name) for name in REVISION.names]


def explode_revisions(pages: DataFrame, *columns: str) -> DataFrame:
    """Return one row per revision with the given columns.

    Each column is a key of ``_ARRAY_COLUMNS`` or ``_DERIVED_COLUMNS``, ``position`` (1-based), or a
    column of ``pages``. Exploding ``p_revisions`` directly would read all its fields from disk.
    Zipping the required arrays reads only those, and gives access to adjacent revisions without a
    window or shuffle.
    """
    required = [
        source
        for column in columns
        for source in (
            _DERIVED_COLUMNS[column][1] if column in _DERIVED_COLUMNS else (column,)
        )
    ]
    array_cols = [name for name in _ARRAY_COLUMNS if name in required] or ["r_id"]
    page_cols = [
        name for name in required if name not in _ARRAY_COLUMNS and name != "position"
    ]
    arrays = pages.selectExpr(
        *page_cols, *(f"{_ARRAY_COLUMNS[name]} AS {name}" for name in array_cols)
    )
    exploded = arrays.selectExpr(
        *page_cols, f"posexplode(arrays_zip({', '.join(array_cols)}))"
    )
    exploded = exploded.selectExpr(*page_cols, "pos + 1 AS position", "col.*")
    return exploded.select(*map(_resolve_column, columns))


def explode_timestamped_revisions(pages: DataFrame, *columns: str) -> DataFrame:
    """Like ``explode_revisions``, but add ``edited_at`` and drop rows with invalid timestamps."""
    return with_pushdown_barrier(
        explode_revisions(pages, *columns, "edited_at")
    ).filter("edited_at IS NOT NULL")


def _resolve_column(column: str) -> Column | str:
    if column not in _DERIVED_COLUMNS:
        return column
    derive, sources = _DERIVED_COLUMNS[column]
    return derive(*map(F.col, sources)).alias(column)
