"""Read and write Avro container files with Spark's built-in Avro file format."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from itertools import batched, chain, islice
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from inktrail.sources.files import HadoopFiles
from inktrail.sources.schemas import SchemaMismatchError, enforce_schema

# The class ships with Spark SQL; only the short name "avro" needs an extra package.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Files up to this size are read in full to validate their header.
SMALL_FILE_BYTES = 8 << 20

_PRIMITIVES = {"long", "string", "boolean", "double"}
_SYNC_MARKER_BYTES = 16
_MAGIC, _SCHEMA_KEY = b"Obj\x01", b"avro.schema"
_FILES_AT_ONCE = 1024


def to_avro_schema(kind: DataType, name: str) -> Any:
    """Convert a Spark type to an Avro schema in which only nullable fields may be null."""
    if isinstance(kind, StructType):
        return {
            "type": "record",
            "name": name,
            "fields": [_to_avro_field(field) for field in kind],
        }
    if isinstance(kind, ArrayType):
        return {"type": "array", "items": to_avro_schema(kind.elementType, name)}
    if kind.typeName() not in _PRIMITIVES:
        raise TypeError(f"no Avro type for {name}: {kind.simpleString()}")
    return kind.typeName()


def _to_avro_field(field: StructField) -> dict[str, Any]:
    avro_type = to_avro_schema(field.dataType, field.name)
    if field.nullable:
        return {"name": field.name, "type": ["null", avro_type], "default": None}
    return {"name": field.name, "type": avro_type}


def configure_avro_writer(
    writer: DataFrameWriter, schema: StructType, name: str
) -> DataFrameWriter:
    """Configure an Avro writer with ``schema``. A null in a required field fails the write."""
    return writer.format(AVRO_FORMAT).option(
        "avroSchema", json.dumps(to_avro_schema(schema, name))
    )


def write_avro(rows: DataFrame, folder: str, schema: StructType, name: str) -> None:
    """Write ``rows`` as Avro, so that any tool reading ``<folder>/*.avro`` gets exactly these rows.

    Existing output is replaced only after the new files are fully written.
    """
    with HadoopFiles(rows.sparkSession).drafting(folder, replacing=True) as staging_dir:
        configure_avro_writer(
            enforce_schema(rows, schema, folder).write, schema, name
        ).save(staging_dir)


def read_avro(
    spark: SparkSession, patterns: str | list[str], schema: StructType
) -> DataFrame:
    """Load the Avro files that match ``patterns``, raising on any schema mismatch.

    Field names, types and nullability must match. Record names, defaults and field order may
    differ, so files from other writers load too.
    """
    expected_schema = _normalize_schema(to_avro_schema(schema, "declared"))
    for file_schema, path in _scan_schemas(spark, patterns):
        if _normalize_schema(file_schema) != expected_schema:
            raise SchemaMismatchError(f"{path} doesn't have the declared schema")
    return spark.read.format(AVRO_FORMAT).schema(schema).load(patterns)


def _scan_schemas(
    spark: SparkSession, patterns: str | list[str]
) -> Iterator[tuple[Any, str]]:
    """Yield each distinct schema at least once, with the path of a file that uses it.

    There can be many small files, so executors read them and group them by header. A header ends at
    the first sync marker, and the same marker ends the file. Spark can't read only the start of a
    file, so the headers of large files are read on the driver.
    """
    files = spark.read.format("binaryFile").load(patterns)
    fs = HadoopFiles(spark)
    is_small = F.col("length") <= SMALL_FILE_BYTES
    sync_marker = f"CAST(substring(content, -{_SYNC_MARKER_BYTES}) AS string)"
    header_col = F.expr(
        f"CAST(substring_index(CAST(content AS string), {sync_marker}, 1) AS binary)"
    )
    for header, path in (
        files.filter(is_small).groupBy(header_col).agg(F.min("path")).toLocalIterator()
    ):
        yield _read_header_schema([header]), path

    def fetch_schema(row: tuple[str]) -> tuple[Any, str]:
        with closing(fs.blocks(row[0])) as blocks:
            return _read_header_schema(blocks), row[0]

    with ThreadPoolExecutor() as pool:
        for batch in batched(
            files.filter(~is_small).select("path").toLocalIterator(), _FILES_AT_ONCE
        ):
            yield from pool.map(fetch_schema, batch)


def _read_header_schema(blocks: Iterable[bytes]) -> Any:
    """Return the schema from an Avro header's metadata, or None. Stops reading at the schema."""
    byte_stream = chain.from_iterable(blocks)

    def read_long() -> int:
        zigzag = 0
        for index, byte in enumerate(byte_stream):
            zigzag |= (byte & 0x7F) << 7 * index
            if byte < 0x80:
                break
        return zigzag >> 1 ^ -(zigzag & 1)

    if bytes(islice(byte_stream, len(_MAGIC))) != _MAGIC:
        return None
    try:
        while entry_count := read_long():
            if entry_count < 0:
                read_long()
            for _ in range(abs(entry_count)):
                key, value = bytes(islice(byte_stream, read_long())), bytes(
                    islice(byte_stream, read_long())
                )
                if key == _SCHEMA_KEY or not key:
                    return json.loads(value)
    except ValueError:
        return None


def _normalize_schema(schema: Any) -> Any:
    """Normalize an Avro schema for comparison, keeping only the parts that constrain values."""
    if isinstance(schema, list):
        return frozenset(_normalize_schema(branch) for branch in schema)
    if not isinstance(schema, dict):
        return schema
    if schema["type"] == "record":
        return frozenset(
            (field["name"], _normalize_schema(field["type"]))
            for field in schema["fields"]
        )
    if schema["type"] == "array":
        return "array", _normalize_schema(schema["items"])
    return schema.get("logicalType") or _normalize_schema(schema["type"])
