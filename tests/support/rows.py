"""Row builders for the input tables. All names, addresses and text are synthetic."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from inktrail.sources.schemas import PAGE_LINK, REVISION_CONTRIBUTOR, TABLES

ANA = ("Ana", 1, None)
BEN = ("Ben", 2, None)
CLEO = ("Cléo", 3, None)
VISITOR = (None, None, "192.0.2.4")
HIDDEN = (None, None, None)

FEED_START = datetime(2020, 2, 1, tzinfo=UTC)


def format_feed_timestamp(seconds: int) -> str:
    """Return the ISO 8601 timestamp at an offset of ``seconds`` from ``FEED_START``."""
    return f"{FEED_START + timedelta(seconds=seconds):%Y-%m-%dT%H:%M:%SZ}"


def revision(r_id, who=ANA, at="2018-03-07T18:04:55Z", size=100, **fields) -> dict:
    return {
        "r_id": r_id,
        "r_timestamp": at,
        "r_contributor": dict(zip(REVISION_CONTRIBUTOR.names, who)),
        "r_text": {"r_text_id": r_id, "r_text_bytes": size},
        **fields,
    }


def page(p_id, title, *revisions, namespace=0) -> dict:
    return {
        "p_id": p_id,
        "p_title": title,
        "p_namespace": namespace,
        "p_revisions": revisions,
    }


def link(source_id, title, namespace=0, source_namespace=0) -> dict:
    return dict(zip(PAGE_LINK.names, (source_id, namespace, title, source_namespace)))


def make_feed_revision(
    r_id, p_id, seconds, who=ANA, title="Page", delay=5, **fields
) -> dict:
    return {
        "p_id": p_id,
        "p_title": title,
        "p_namespace": 0,
        "published_at": FEED_START + timedelta(seconds=seconds + delay),
        **revision(r_id, who, format_feed_timestamp(seconds), **fields),
    }


def make_link_change(change_id, seconds, change_kind, changed_link) -> dict:
    changed_at = FEED_START + timedelta(seconds=seconds)
    change = {
        "change_id": change_id,
        "changed_at": changed_at,
        "change_kind": change_kind,
    }
    return {**change, **changed_link}


def create_dataframe(spark: SparkSession, schema: str, rows: list) -> DataFrame:
    """Create a DataFrame from dicts or tuples. ``schema`` is DDL or the name of an input table."""
    spark_schema = TABLES.get(schema) or StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(spark_schema.names, row))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema))
    )


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table])), path)


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in TABLES:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()
