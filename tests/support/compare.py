"""Helpers for order-independent row comparison and for running SQL on a data folder."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from inktrail.sources.schemas import TABLES


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return value


def to_tuples(result: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Convert rows to nested tuples, with UTC timestamps and doubles rounded to nine places."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return list(
        map(
            _normalize_value,
            result.to_pylist() if isinstance(result, pa.Table) else result,
        )
    )


def assert_same_rows(actual, expected) -> None:
    actual_counts = Counter(to_tuples(actual))
    expected_counts = Counter(to_tuples(expected))
    unexpected = list(actual_counts - expected_counts)[:3]
    missing = list(expected_counts - actual_counts)[:3]
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nmissing: {missing}"


def _normalize_type(dtype: pa.DataType):
    """Strip engine-specific details from a type: widths, time zones and nullability."""
    if pa.types.is_struct(dtype):
        return [(field.name, _normalize_type(field.type)) for field in dtype]
    if pa.types.is_list(dtype):
        return "list", _normalize_type(dtype.value_type)
    if pa.types.is_integer(dtype) or pa.types.is_decimal(dtype) and not dtype.scale:
        return "integer"
    return "timestamp" if pa.types.is_timestamp(dtype) else str(dtype)


def assert_matches_sql(actual: DataFrame | pa.Table, folder: str, sql: str) -> None:
    expected = run_sql(folder, sql)
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    assert _normalize_type(pa.struct(actual.schema)) == _normalize_type(
        pa.struct(expected.schema)
    )
    assert_same_rows(actual, expected)


def check_each(check: Callable[..., None], cases: Mapping[str, tuple]) -> None:
    """Run ``check`` on all cases concurrently and report every failure with its case name."""
    with ThreadPoolExecutor(6) as pool:
        futures = {name: pool.submit(check, *args) for name, args in cases.items()}
    errors = {
        name: error for name, future in futures.items() if (error := future.exception())
    }
    for name, error in errors.items():
        error.add_note(f"in the case {name}")
    if errors:
        raise ExceptionGroup(", ".join(errors), list(errors.values()))


def rank_counts(counts: dict[tuple, int]) -> list[tuple]:
    """Return (rank, name, id, ip, count) per contributor, by descending count with nulls last."""

    def sort_key(contributor: tuple) -> tuple:
        return -counts[contributor], [(field is None, field) for field in contributor]

    return [
        (rank, *key, counts[key])
        for rank, key in enumerate(sorted(counts, key=sort_key), start=1)
    ]
