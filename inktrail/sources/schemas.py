"""Declared schemas of the master tables, the feeds and the other inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Stored in the master table for an empty parent id and for a missing text id or size.
SENTINEL = -911

_LONG = LongType()
_TEXT = StringType()
_TIME = TimestampType()


class SchemaMismatchError(ValueError):
    """A table or file doesn't match the declared schema."""


def _required(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=False)


def _optional(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=True)


def _struct(*fields: StructField) -> StructType:
    return StructType(list(fields))


REVISION_CONTRIBUTOR = _struct(
    _optional("r_username", _TEXT),
    _optional("r_contributor_id", _LONG),
    _optional("r_contributor_ip", _TEXT),
)

REVISION = _struct(
    _required("r_id", _LONG),
    _optional("r_parent_id", _LONG),
    _required("r_timestamp", _TEXT),
    _required("r_contributor", REVISION_CONTRIBUTOR),
    _optional("r_minor", _TEXT),
    _optional("r_comment", _TEXT),
    _optional("r_model", _TEXT),
    _optional("r_format", _TEXT),
    _required(
        "r_text",
        _struct(_optional("r_text_id", _LONG), _optional("r_text_bytes", _LONG)),
    ),
    _optional("r_sha1", _TEXT),
)

PAGE_HISTORY = _struct(
    _required("p_title", _TEXT),
    _required("p_namespace", _LONG),
    _required("p_id", _LONG),
    _required("p_revisions", ArrayType(REVISION, containsNull=False)),
)

PAGE_LINK = _struct(
    _required("pl_from", _LONG),
    _required("pl_namespace", _LONG),
    _required("pl_title", _TEXT),
    _required("pl_from_namespace", _LONG),
)

REVISION_FEED = _struct(
    _required("published_at", _TIME),
    _required("p_id", _LONG),
    _required("p_title", _TEXT),
    _required("p_namespace", _LONG),
    *REVISION.fields,
)

LINK_FEED = _struct(
    _required("change_id", _LONG),
    _required("changed_at", _TIME),
    _required("change_kind", _TEXT),
    *PAGE_LINK.fields,
)

HISTORY_DUMP = _struct(
    _required("piece_id", _LONG),
    _required("file_name", _TEXT),
    _required("xml_text", _TEXT),
)

LINK_DUMP = _struct(
    _required("line_id", _LONG),
    _required("file_name", _TEXT),
    _required("line_bytes", BinaryType()),
)

ACCOUNT_LABEL = _struct(
    _required("account_id", _LONG),
    _required("username", _TEXT),
    _required("is_bot", BooleanType()),
)

TOPIC_LIST = _struct(_required("topic_id", _LONG), _optional("keyword", _TEXT))

TABLES = {
    "page_history": PAGE_HISTORY,
    "page_link": PAGE_LINK,
    "revision_feed": REVISION_FEED,
    "link_feed": LINK_FEED,
    "history_dump": HISTORY_DUMP,
    "link_dump": LINK_DUMP,
    "account_label": ACCOUNT_LABEL,
    "topic_list": TOPIC_LIST,
}


def enforce_schema(df: DataFrame, schema: StructType, label: str) -> DataFrame:
    """Return ``df`` in the column order of ``schema``, or raise if names or types differ.

    Nullability isn't compared, because Spark reads every file column as nullable.
    """
    expected = {field.simpleString() for field in schema}
    actual = {field.simpleString() for field in df.schema}
    if actual != expected:
        raise SchemaMismatchError(
            f"{label}: missing {sorted(expected - actual)}, unexpected {sorted(actual - expected)}"
        )
    return df.select(*schema.names)
