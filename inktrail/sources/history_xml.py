"""Parse page-history XML into typed pages and revisions, with an error reason for invalid pages.

There are two parsing modes. *Verbatim* mode populates the nested master table: it keeps timestamps
as strings, writes the sentinel for missing numbers and requires a contributor. *Clean* mode
populates a flat revision table with real nulls, parsed timestamps and the minor-edit flag.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.functions.times import utc_instant
from inktrail.sources.schemas import SENTINEL

HISTORY_EXTENSION = ".xml"
PAGE_START, PAGE_END = "<page>", "</page>"

# Spark's XML parser is quadratic in the number of revisions per page, so long pages are parsed
# in chunks of about this many characters.
STRETCH_LENGTH = 500_000

# Numbers are read as strings to distinguish an empty element from a missing or malformed one.
_HEAD = {
    "title": "string",
    "ns": "string",
    "id": "string",
    "redirect": "struct<_title string>",
}
_HEAD_XML = ", ".join(f"{name} {data_type}" for name, data_type in _HEAD.items())
_PAGE_XML = f"""
    {_HEAD_XML},
    revision array<struct<
        id string, parentid string, timestamp string,
        contributor struct<username string, id string, ip string>,
        minor string, comment string, model string, format string,
        text struct<_id string, _bytes string>, sha1 string>>
"""
_XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_ill_formed",
    "ignoreSurroundingSpaces": "false",
}


def extract_page_element(text: Column) -> Column:
    """Extract from the opening page tag through the closing one, or to the end if truncated."""
    return F.regexp_extract(text, f"(?s){PAGE_START}(?:.*{PAGE_END}|.*)", 0)


def page_elements(dump_df: DataFrame) -> DataFrame:
    """Extract page elements from dump rows: ``piece_id``, ``file_name``, ``page_xml``."""
    is_page = F.col("xml_text").rlike(rf"^\s*{PAGE_START}")
    return dump_df.filter(
        F.col("file_name").endswith(HISTORY_EXTENSION) & is_page
    ).select(
        "piece_id",
        "file_name",
        extract_page_element(F.col("xml_text")).alias("page_xml"),
    )


def parse_verbatim_pages(elements: DataFrame) -> DataFrame:
    """Parse page elements into rows of the nested master table.

    The output has the master columns plus ``file_name``, ``reason`` and ``page_xml``. The last two
    are null for valid pages.
    """
    return _parse_pages(elements, _parse_verbatim_revision, _verbatim_revision_error)


def parse_clean_pages(elements: DataFrame) -> DataFrame:
    """Like ``parse_verbatim_pages``, but parse each element of ``p_revisions`` in clean mode."""
    return _parse_pages(elements, _parse_clean_revision, _revision_error)


def parse_page_headers(elements: DataFrame) -> DataFrame:
    """Parse only each page's header, returning ``piece_id``, id, title, namespace and any redirect.

    ``p_id`` is null if the page is malformed or has no title or id.
    """
    page = F.col("page")
    is_valid = page["_ill_formed"].isNull() & _text(page["title"]).isNotNull()
    return elements.withColumn("page", _parse_xml(F.col("page_xml"), _HEAD_XML)).select(
        "piece_id",
        F.when(is_valid, _try_cast_long(page["id"])).alias("p_id"),
        page["title"].alias("p_title"),
        _try_cast_long(page["ns"]).alias("p_namespace"),
        page["redirect"].isNotNull().alias("is_redirect"),
        page["redirect"]["_title"].alias("redirect_title"),
    )


def _parse_xml(xml: Column, fields: str) -> Column:
    # The corrupt record column must come last: Spark leaves any field after it null.
    return F.from_xml(xml, f"{fields}, _ill_formed string", _XML_OPTIONS)


def _with_parsed_page(elements: DataFrame) -> DataFrame:
    """Add a ``page`` struct column parsed from ``page_xml``.

    Long pages are split into chunks at revision boundaries, each wrapped in its own page tags. If
    any chunk is malformed, this falls back to parsing the whole page. As with short pages, the last
    occurrence of a repeated title, namespace or id is used, wherever it appears.
    """
    xml = F.col("page_xml")
    chunk_pattern = rf"(?s)\G.{{{STRETCH_LENGTH}}}.*?</revision>"
    chunks = F.split(
        F.regexp_replace(xml, chunk_pattern, f"$0{PAGE_END}\0{PAGE_START}"), "\0"
    )
    parsed_chunks = F.transform(chunks, lambda text: _parse_xml(text, _PAGE_XML))
    chunked_df = elements.withColumn(
        "parts", F.when(F.octet_length(xml) > STRETCH_LENGTH, parsed_chunks)
    )
    all_well_formed = F.expr("forall(parts, part -> part._ill_formed IS NULL)")
    header_cols = (
        F.expr(f"try_element_at(array_compact(parts.{name}), -1) AS {name}")
        for name in _HEAD
    )
    merged_page = F.struct(
        *header_cols,
        F.flatten(F.array_compact("parts.revision")).alias("revision"),
        F.lit(None).cast("string").alias("_ill_formed"),
    )
    return chunked_df.withColumn(
        "page",
        F.when(all_well_formed, merged_page).otherwise(_parse_xml(xml, _PAGE_XML)),
    )


def _parse_pages(
    elements: DataFrame,
    parse_revision: Callable[[Column], Column],
    validate_revision: Callable[[Column], Column],
) -> DataFrame:
    page, reason = F.col("page"), F.col("reason")
    parsed_df = _with_parsed_page(elements)
    error = F.coalesce(
        _page_error(page), F.array_min(F.transform("page.revision", validate_revision))
    )
    revisions = F.coalesce(F.transform("page.revision", parse_revision), F.array())
    return parsed_df.withColumn("reason", error).select(
        "file_name",
        F.when(reason.isNotNull(), F.col("page_xml")).alias("page_xml"),
        "reason",
        page["title"].alias("p_title"),
        _try_cast_long(page["ns"]).alias("p_namespace"),
        _try_cast_long(page["id"]).alias("p_id"),
        F.when(reason.isNull(), revisions).alias("p_revisions"),
    )


def _text(value: Column) -> Column:
    return F.when(value != "", value)


def _try_cast_long(value: Column) -> Column:
    return value.try_cast("bigint")


def _any_malformed(*cols: Column) -> Column:
    return reduce(or_, ((col != "") & _try_cast_long(col).isNull() for col in cols))


def _page_error(page: Column) -> Column:
    return (
        F.when(page["_ill_formed"].isNotNull(), "ill-formed XML")
        .when(_text(page["title"]).isNull(), "page has no title")
        .when(
            _try_cast_long(page["ns"]).isNull(),
            "page namespace is missing or no integer",
        )
        .when(_try_cast_long(page["id"]).isNull(), "page id is missing or no integer")
    )


def _revision_error(revision: Column) -> Column:
    text = revision["text"]
    return (
        F.when(
            _try_cast_long(revision["id"]).isNull(),
            "revision id is missing or no integer",
        )
        .when(_text(revision["timestamp"]).isNull(), "revision has no timestamp")
        .when(text.isNull(), "revision has no text element")
        .when(_any_malformed(revision["parentid"]), "parent id is no integer")
        .when(
            _any_malformed(revision["contributor"]["id"]),
            "contributor id is no integer",
        )
        .when(
            _any_malformed(text["_id"], text["_bytes"]), "text id or size is no integer"
        )
    )


def _verbatim_revision_error(revision: Column) -> Column:
    text = revision["text"]
    return (
        F.when(revision["contributor"].isNull(), "revision has no contributor element")
        .when(
            (text["_id"] == "") | (text["_bytes"] == ""),
            "text id or size is no integer",
        )
        .otherwise(_revision_error(revision))
    )


def _parse_verbatim_revision(revision: Column) -> Column:
    contributor = revision["contributor"]
    text = revision["text"]
    parent_id = revision["parentid"]
    return F.struct(
        _try_cast_long(revision["id"]).alias("r_id"),
        F.when(parent_id == "", SENTINEL)
        .otherwise(_try_cast_long(parent_id))
        .alias("r_parent_id"),
        revision["timestamp"].alias("r_timestamp"),
        F.struct(
            _text(contributor["username"]).alias("r_username"),
            _try_cast_long(contributor["id"]).alias("r_contributor_id"),
            _text(contributor["ip"]).alias("r_contributor_ip"),
        ).alias("r_contributor"),
        _text(revision["minor"]).alias("r_minor"),
        _text(revision["comment"]).alias("r_comment"),
        _text(revision["model"]).alias("r_model"),
        _text(revision["format"]).alias("r_format"),
        F.struct(
            F.coalesce(_try_cast_long(text["_id"]), F.lit(SENTINEL)).alias("r_text_id"),
            F.coalesce(_try_cast_long(text["_bytes"]), F.lit(SENTINEL)).alias(
                "r_text_bytes"
            ),
        ).alias("r_text"),
        _text(revision["sha1"]).alias("r_sha1"),
    )


def _parse_clean_revision(revision: Column) -> Column:
    contributor = revision["contributor"]
    return F.struct(
        _try_cast_long(revision["id"]).alias("r_id"),
        _try_cast_long(revision["parentid"]).alias("parent_id"),
        utc_instant(revision["timestamp"]).alias("edited_at"),
        _text(contributor["username"]).alias("name"),
        _try_cast_long(contributor["id"]).alias("id"),
        _text(contributor["ip"]).alias("ip"),
        revision["minor"].isNotNull().alias("is_minor"),
        _text(revision["comment"]).alias("comment"),
        _try_cast_long(revision["text"]["_bytes"]).alias("size"),
        _text(revision["sha1"]).alias("sha1"),
        contributor.isNull().alias("lacks_contributor"),
    )
