"""Sequential reference parsers for the dumps, sharing no code with the library's parsers."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import suppress
from datetime import datetime
from xml.etree import ElementTree

from tests.support.rows import read_rows

INSERT_PREFIX = "INSERT INTO `pagelinks` VALUES "
PAGE_PARSE_ERRORS = (ElementTree.ParseError, ValueError, TypeError, AttributeError)


def integer(text: str) -> int:
    if not -(2**63) <= int(text) < 2**63:
        raise ValueError(text)
    return int(text)


def parse_timestamp(text: str) -> datetime | None:
    with suppress(ValueError):
        parsed = datetime.fromisoformat(text)
        if f"{parsed:%Y-%m-%dT%H:%M:%SZ}" == text:
            return parsed
    return None


def iter_page_xml(folder: str, version: str = "") -> Iterator[tuple[str, str]]:
    """Yield (file name, XML) for each page in the XML files, optionally for one export version."""
    headers = {}
    for fragment in sorted(
        read_rows(folder, "history_dump"), key=lambda row: row["piece_id"]
    ):
        name = fragment["file_name"]
        text = fragment["xml_text"].strip()
        header = headers.setdefault(name, text)
        if (
            name.endswith(".xml")
            and text.startswith("<page>")
            and f"export-{version}" in header
        ):
            yield name, text


def _get_required_text(element, path: str) -> str:
    if not element.findtext(path):
        raise ValueError(path)
    return element.findtext(path)


def _parse_optional_field(element, path: str, convert=str):
    return convert(text) if (text := element.findtext(path)) else None


def _parse_contributor(revision) -> tuple:
    fields = (("username", str), ("id", integer), ("ip", str))
    return tuple(
        _parse_optional_field(revision, f"contributor/{tag}", convert)
        for tag, convert in fields
    )


def _parse_page_header(page) -> tuple:
    return (
        _get_required_text(page, "title"),
        integer(page.findtext("ns")),
        integer(page.findtext("id")),
    )


def parse_raw_page(xml: str) -> tuple | None:
    """Parse a page into (title, namespace, id, revisions), or return None if it is malformed."""

    def parse_revision(revision) -> tuple:
        if revision.find("contributor") is None:
            raise ValueError("contributor")
        parent_id = revision.findtext("parentid")
        text = revision.find("text")
        return (
            integer(revision.findtext("id")),
            None if parent_id is None else integer(parent_id or "-911"),
            _get_required_text(revision, "timestamp"),
            _parse_contributor(revision),
            *(
                _parse_optional_field(revision, tag)
                for tag in ("minor", "comment", "model", "format")
            ),
            tuple(integer(text.get(name, "-911")) for name in ("id", "bytes")),
            _parse_optional_field(revision, "sha1"),
        )

    with suppress(*PAGE_PARSE_ERRORS):
        page = ElementTree.fromstring(xml)
        return *_parse_page_header(page), [
            parse_revision(revision) for revision in page.findall("revision")
        ]
    return None


def parse_clean_page(xml: str) -> tuple | None:
    """Parse a page like ``parse_raw_page``, but with revisions in the flat table's schema."""

    def parse_revision(revision) -> tuple:
        text = revision.find("text")
        integer(text.get("id") or "0")
        return (
            integer(revision.findtext("id")),
            _parse_optional_field(revision, "parentid", integer),
            parse_timestamp(_get_required_text(revision, "timestamp")),
            *_parse_contributor(revision),
            revision.find("minor") is not None,
            _parse_optional_field(revision, "comment"),
            integer(text.get("bytes")) if text.get("bytes") else None,
            _parse_optional_field(revision, "sha1"),
        )

    with suppress(*PAGE_PARSE_ERRORS):
        page = ElementTree.fromstring(xml)
        return *_parse_page_header(page), [
            parse_revision(revision) for revision in page.findall("revision")
        ]
    return None


def read_sql_lines(folder: str) -> list[tuple[str, str]]:
    """Return (file name, text) for each SQL file line, decoded as Latin-1 and left-stripped."""
    return [
        (line["file_name"], line["line_bytes"].decode("latin-1").lstrip())
        for line in read_rows(folder, "link_dump")
        if line["file_name"].endswith(".sql")
    ]


def verbatim_links(line: str) -> Iterator[tuple]:
    values = line.removeprefix(INSERT_PREFIX) if line.startswith(INSERT_PREFIX) else ""
    for tuple_text in values.rpartition(";")[0][1:-1].split("),("):
        if match := re.fullmatch(
            r"(-?\d+),(-?\d+),'(.*)',(-?\d+)", tuple_text, re.DOTALL
        ):
            with suppress(ValueError):
                yield integer(match[1]), integer(match[2]), match[3], integer(match[4])


def clean_links(line: str) -> Iterator[tuple]:
    characters = iter(
        line.removeprefix(INSERT_PREFIX) if line.startswith(INSERT_PREFIX) else ""
    )
    fields, in_quotes = [""], False
    for character in characters:
        if character == "'":
            in_quotes = not in_quotes
        if in_quotes and character == "\\":
            fields[-1] += next(characters, "")
        elif in_quotes or character not in "(,)":
            fields[-1] += character
        elif character == ",":
            fields.append("")
        else:
            if character == ")" and len(fields) == 4 and fields[2].startswith("'"):
                with suppress(ValueError):
                    title = fields[2][1:-1].encode("latin-1").decode().replace("_", " ")
                    yield integer(fields[0]), integer(fields[1]), title, integer(
                        fields[3]
                    )
            fields = [""]
