"""The raw landing directory, which stores dump files as delivered.

A dump is either a single file or a directory of the same name containing numbered part files.
Both layouts are read in parallel splits, and the directory layout can also be written in parallel.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, suppress
from typing import NamedTuple
from urllib.parse import unquote
from xml.etree.ElementTree import ParseError, XMLPullParser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inktrail.sources.files import HadoopFiles, escape_glob
from inktrail.sources.history_xml import (
    HISTORY_EXTENSION,
    PAGE_END,
    PAGE_START,
    extract_page_element,
)
from inktrail.sources.link_sql import LINK_EXTENSION

# Usually enough for a dump's root tag; a longer one just takes more reads.
_ROOT_TAG_BYTES = 1024


class DumpConflictError(FileExistsError):
    """An incoming dump has the same name as one in the raw directory, but different content."""


class Dump(NamedTuple):
    """A single dump in a raw directory."""

    name: str
    path: str
    in_parts: bool


class RawFolder:
    """The dumps under ``path``, excluding those whose name starts with the regex ``ignore``."""

    def __init__(self, spark: SparkSession, path: str, ignore: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self._ignore = ignore
        self._files = HadoopFiles(spark)

    def dumps(self, extension: str) -> list[Dump]:
        """List the dumps with this extension, which excludes incomplete files and backups."""
        candidates = (
            Dump(unquote(name) if is_folder else name, f"{self.path}/{name}", is_folder)
            for name, is_folder in self._files.children(self.path)
        )
        return [
            dump
            for dump in candidates
            if dump.name.endswith(extension)
            and not (self._ignore and re.match(self._ignore, dump.name))
        ]

    def xml_namespaces(self, dumps: Sequence[Dump]) -> dict[Dump, str]:
        """Return each dump's root XML namespace, which identifies its export version."""
        with ThreadPoolExecutor() as pool:
            return dict(zip(dumps, pool.map(self._xml_namespace, dumps)))

    def _xml_namespace(self, dump: Dump) -> str:
        parts = [dump.path]
        if dump.in_parts:
            # Part numbers can exceed five digits in a large write, so sort shorter names first.
            names = sorted(
                (part.name for part in self._files.children(dump.path)), key=len
            )
            parts = [f"{dump.path}/{name}" for name in names]
        parser = XMLPullParser(["start"])
        with suppress(ParseError):
            for part in parts:
                with closing(self._files.blocks(part, _ROOT_TAG_BYTES)) as blocks:
                    for block in blocks:
                        parser.feed(block)
                        for _, root in parser.read_events():
                            return root.tag.rpartition("}")[0].removeprefix("{")
        return ""

    def page_elements(self, dumps: Sequence[Dump]) -> DataFrame:
        """Read XML dumps as one row per page element: ``file_name``, ``page_xml``.

        Spark's XML source reads a multi-line file in one task. Reading plain text delimited by the
        opening page tag makes any file splittable and keeps a corrupt page from affecting the next.
        """
        records = self.spark.read.text(_escaped_paths(dumps), lineSep=PAGE_START)
        body = F.col("value")
        return records.filter(body.contains("<title") | body.contains(PAGE_END)).select(
            _dump_name(lambda file: file.endswith(HISTORY_EXTENSION)).alias(
                "file_name"
            ),
            extract_page_element(F.concat(F.lit(PAGE_START), body)).alias("page_xml"),
        )

    def link_lines(self, dumps: Sequence[Dump]) -> DataFrame:
        """Read SQL dumps as one row per undecoded line: ``file_name``, ``line_bytes``."""
        return _to_dump_lines(self.spark.read.text(_escaped_paths(dumps), lineSep="\n"))

    def link_line_stream(self, files_per_batch: int = 1000) -> DataFrame:
        """Like ``link_lines``, but stream every SQL dump that arrives in the directory."""
        reader = self.spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        return _to_dump_lines(
            reader.text(f"{escape_glob(self.path)}/*{LINK_EXTENSION}", lineSep="\n")
        )

    def land_history(self, dump_df: DataFrame) -> None:
        """Store XML dumps delivered as rows of ``piece_id``, ``file_name`` and ``xml_text``.

        Rows without a trailing newline get one, which falls outside any page element.
        """
        text = F.col("xml_text")
        line = F.when(text.endswith("\n"), F.left(text, F.length(text) - 1)).otherwise(
            text
        )
        self._land(dump_df, "piece_id", line)

    def land_links(self, lines: DataFrame) -> None:
        """Store SQL dumps delivered as rows of ``line_id``, ``file_name`` and ``line_bytes``."""
        self._land(lines, "line_id", F.col("line_bytes").cast("string"))

    def _land(self, df: DataFrame, order_col: str, line: Column) -> None:
        """Stage and publish new dumps as sorted part files. Redelivered dumps must be unchanged."""
        if existing_dumps := self._redelivered(df):
            is_redelivered = F.col("file_name").isin(
                [dump.name for dump in existing_dumps]
            )
            self._require_same(
                existing_dumps, df.filter(is_redelivered).select("file_name", line)
            )
            df = df.filter(~is_redelivered)
        df = df.filter("file_name <> ''")
        staging_dir = self._files.claim(f"{self.path}/_landing-{uuid.uuid4().hex}")
        sorted_df = df.orderBy("file_name", order_col).select("file_name", line)
        try:
            sorted_df.write.partitionBy("file_name").text(staging_dir, lineSep="\n")
            for entry in self._files.children(staging_dir):
                name = entry.name.removeprefix("file_name=")
                escaped_name = re.sub(
                    r"^[._]", lambda match: f"%{ord(match[0]):02X}", name
                )
                self._files.publish(
                    f"{staging_dir}/{entry.name}", f"{self.path}/{escaped_name}"
                )
        finally:
            self._files.remove_own(staging_dir)

    def _redelivered(self, df: DataFrame) -> list[Dump]:
        if not self._files.exists(self.path):
            return []
        names = {name for (name,) in df.select("file_name").distinct().collect()}
        return [
            dump
            for dump in RawFolder(self.spark, self.path).dumps("")
            if dump.name in names
        ]

    def _require_same(self, dumps: Sequence[Dump], incoming_df: DataFrame) -> None:
        """Raise ``DumpConflictError`` if a dump's stored and incoming line-hash sums differ."""
        names = [dump.name for dump in dumps]
        stored_df = self.spark.read.text(_escaped_paths(dumps), lineSep="\n")
        stored_df = stored_df.select(
            _dump_name(lambda file: file.isin(names)), "value", F.lit(1)
        )
        combined_df = stored_df.union(incoming_df.select("*", F.lit(-1))).toDF(
            "name", "text", "sign"
        )
        # Decode as Latin-1 so that invalid UTF-8 bytes are preserved by the split.
        line = F.explode(
            F.split(F.decode(F.col("text").cast("binary"), "ISO-8859-1"), "\n")
        )
        lines_by_dump = (
            combined_df.withColumn("line", line).filter("line <> ''").groupBy("name")
        )
        checksum_diffs = lines_by_dump.agg(
            F.expr("sum(sign * CAST(xxhash64(line) AS decimal(20))) AS balance")
        )
        if mismatch := checksum_diffs.filter("balance <> 0").first():
            raise DumpConflictError(
                f"{self.path} already holds another {mismatch.name}"
            )


def _escaped_paths(dumps: Sequence[Dump]) -> list[str]:
    return [escape_glob(dump.path) for dump in dumps]


def _to_dump_lines(text_df: DataFrame) -> DataFrame:
    return text_df.select(
        _dump_name(lambda file: file.endswith(LINK_EXTENSION)).alias("file_name"),
        F.col("value").cast("binary").alias("line_bytes"),
    )


def _dump_name(is_dump: Callable[[Column], Column]) -> Column:
    """Return a row's source dump name: the file name, or the parent directory for a part file."""
    segments = F.split(F.substring_index("_metadata.file_path", "/", -2), "/")
    dir_name = _percent_decode(segments[0])
    file_name = _percent_decode(segments[1])
    return F.when(is_dump(file_name), file_name).otherwise(_percent_decode(dir_name))


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
