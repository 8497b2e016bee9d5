"""Parse the raw lines of SQL link dumps into link rows, with a reason for each rejected tuple.

There are two parsing modes. *Verbatim* mode decodes as ISO-8859-1, splits on every ``),(`` and
preserves escapes and underscores, so master tables stay comparable with older loads. *Clean* mode
respects quoting and decodes UTF-8, so that link titles can be joined to page titles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.functions.titles import (
    BYTE_CHARSET,
    normalize_link_title,
    utf8_from_bytes,
)
from inktrail.sources.schemas import PAGE_LINK

LINK_EXTENSION = ".sql"
STATEMENT_START = "INSERT INTO `pagelinks` VALUES "

NOT_A_TUPLE = "not four fields with a quoted title"
NOT_AN_INTEGER = "a number field is no 64-bit integer"
NOT_UTF8 = "title is invalid UTF-8"

_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(256))))

# Possessive quantifiers keep matching linear and avoid stack overflows on megabyte-long lines.
_QUOTED_TEXT = r"(?:[^'\\]++|\\.)*+"
_ANY_TUPLE = rf"(?s)\((?:[^'()]++|'{_QUOTED_TEXT}'?)*+\)?"
_CLEAN_TUPLE_PATTERN = rf"(?s)^\({{number}},{{number}},'{_QUOTED_TEXT}',{{number}}\)\z"
_VERBATIM_TUPLE_PATTERN = r"(?s)^{number},{number},'.*',{number}\z"
_INTEGER, _ANY_FIELD = r"[+-]?[0-9]++", r"[^,]*"


def statements(lines: DataFrame) -> DataFrame:
    """Return one row per ``.sql`` line; ``values`` is null unless the line is a pagelinks INSERT.

    ``values`` is decoded as one character per byte, so invalid UTF-8 affects only its own tuple.
    """
    line = F.ltrim(F.decode("line_bytes", BYTE_CHARSET), F.lit(_WHITE_SPACE))
    values_clause = F.rtrim(
        F.substr("line", F.lit(len(STATEMENT_START) + 1)), F.lit(_WHITE_SPACE)
    )
    return (
        lines.filter(F.col("file_name").endswith(LINK_EXTENSION))
        .select("file_name", line.alias("line"))
        .withColumn(
            "values", F.when(F.col("line").startswith(STATEMENT_START), values_clause)
        )
        .drop("line")
    )


def parse_verbatim_tuples(lines: DataFrame) -> DataFrame:
    """Parse tuples in verbatim mode, returning one row per tuple.

    The output has the link columns, ``file_name``, and ``reason`` and ``tuple`` for invalid rows.
    """
    last_semicolon = F.length("values") - F.length(F.substring_index("values", ";", -1))
    values_body = F.substr("values", F.lit(2), last_semicolon - 3)
    raw_tuples = F.when(F.col("values").contains(";"), F.split(values_body, r"\),\("))
    tuples = statements(lines).select("file_name", F.explode(raw_tuples).alias("tuple"))
    return _with_error_reason(
        _split_fields(tuples, _VERBATIM_TUPLE_PATTERN, F.col("tuple")),
        _VERBATIM_TUPLE_PATTERN,
    )


def parse_clean_tuples(lines: DataFrame) -> DataFrame:
    """Parse tuples in clean mode, returning one row per tuple.

    The output has the link columns, ``file_name``, and ``reason`` and ``tuple`` for invalid rows.
    """
    raw_tuples = F.regexp_extract_all("values", F.lit(_ANY_TUPLE), 0)
    tuples = statements(lines).select("file_name", F.explode(raw_tuples).alias("tuple"))
    links = _split_fields(
        tuples, _CLEAN_TUPLE_PATTERN, F.expr("substr(tuple, 2, length(tuple) - 2)")
    )
    title = F.regexp_replace(utf8_from_bytes(F.col("pl_title")), r"(?s)\\(.)", "$1")
    return _with_error_reason(
        links.withColumn("pl_title", normalize_link_title(title)), _CLEAN_TUPLE_PATTERN
    )


def filter_valid_links(tuples: DataFrame) -> DataFrame:
    """Return the valid rows from either parsing mode, with only the link table's columns."""
    return tuples.filter(F.col("reason").isNull()).select(*PAGE_LINK.names)


def _matches_pattern(tuple_pattern: str, number_pattern: str) -> Column:
    return F.col("tuple").rlike(tuple_pattern.format(number=number_pattern))


def _split_fields(tuples: DataFrame, tuple_pattern: str, fields: Column) -> DataFrame:
    """Split ``number,number,'title',number`` from both ends, since titles can contain commas."""
    parts = F.split(F.when(_matches_pattern(tuple_pattern, _INTEGER), fields), ",", 3)
    last_field = "substring_index(parts[2], ',', -1)"
    return tuples.withColumn("parts", parts).selectExpr(
        "file_name",
        "tuple",
        "try_cast(parts[0] AS bigint) AS pl_from",
        "try_cast(parts[1] AS bigint) AS pl_namespace",
        f"substr(parts[2], 2, length(parts[2]) - length({last_field}) - 3) AS pl_title",
        f"try_cast({last_field} AS bigint) AS pl_from_namespace",
    )


def _with_error_reason(links: DataFrame, tuple_pattern: str) -> DataFrame:
    has_null_number = F.expr(
        "pl_from IS NULL OR pl_namespace IS NULL OR pl_from_namespace IS NULL"
    )
    parse_error = F.when(
        _matches_pattern(tuple_pattern, _ANY_FIELD), NOT_AN_INTEGER
    ).otherwise(NOT_A_TUPLE)
    reason = F.when(has_null_number, parse_error).when(F.isnull("pl_title"), NOT_UTF8)
    links = links.withColumn("reason", reason)
    return links.withColumn("tuple", F.expr("IF(reason IS NULL, NULL, tuple)"))
