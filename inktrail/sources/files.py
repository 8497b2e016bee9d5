"""Metadata operations on any Hadoop-compatible file system. Not used for bulk data."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

REPLACED_DIR = "_replaced"

_BLOCK_BYTES = 1 << 16
_claimed_paths: set[str] = set()


class FileEntry(NamedTuple):
    """An entry in a directory listing."""

    name: str
    is_folder: bool


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class HadoopFiles:
    """A wrapper around the Hadoop FileSystem API that resolves the file system from each path."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def any_match(self, pattern: str) -> bool:
        """Return whether any file or directory matches a glob pattern."""
        fs, hadoop_path = self._locate(pattern)
        return bool(fs.globStatus(hadoop_path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def children(self, directory: str) -> list[FileEntry]:
        """List a directory sorted by name, skipping hidden entries as Spark's readers do."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            raise FileNotFoundError(directory)
        entries = (
            FileEntry(status.getPath().getName(), status.isDirectory())
            for status in fs.listStatus(hadoop_path)
        )
        return sorted(
            entry for entry in entries if not entry.name.startswith(("_", "."))
        )

    def blocks(self, path: str, block_size: int = _BLOCK_BYTES) -> Iterator[bytes]:
        """Read a file lazily in blocks, so that callers can stop after the header."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            while block := bytes(stream.readNBytes(block_size)):
                yield block
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Return the content of a small UTF-8 file."""
        return b"".join(self.blocks(path)).decode()

    def write_new(self, path: str, text: str) -> None:
        """Create a small file atomically. Raise ``FileExistsError`` if it already exists."""
        with self.drafting(path) as staging_path:
            fs, hadoop_path = self._locate(staging_path)
            with closing(fs.create(hadoop_path, False)) as stream:
                stream.write(text.encode())

    @contextmanager
    def drafting(self, path: str, replacing: bool = False) -> Iterator[str]:
        """Yield a hidden staging path next to ``path``, and ``publish`` it if the block succeeds.

        With ``replacing``, existing data is moved to the sibling ``REPLACED_DIR``, not deleted.
        """
        (parent_dir, name), suffix = posixpath.split(path), uuid.uuid4().hex
        staging_path = self.claim(posixpath.join(parent_dir, f"_draft-{suffix}"))
        try:
            yield staging_path
            if replacing and self.exists(path):
                fs, backup_dir = self._locate(posixpath.join(parent_dir, REPLACED_DIR))
                fs.mkdirs(backup_dir)
                self.publish(
                    path, posixpath.join(parent_dir, REPLACED_DIR, f"{name}-{suffix}")
                )
            self.publish(staging_path, path)
        finally:
            self.remove_own(staging_path)

    def publish(self, source_path: str, target_path: str) -> None:
        """Rename a fully written file or directory to ``target_path``, which must not exist."""
        fs, hadoop_path = self._locate(target_path)
        if fs.exists(hadoop_path) or not fs.rename(
            self._path(source_path), hadoop_path
        ):
            raise FileExistsError(target_path)

    def claim(self, path: str) -> str:
        """Register an unused path as owned by this process, so ``remove_own`` may delete it."""
        if self.exists(path):
            raise FileExistsError(path)
        _claimed_paths.add(path)
        return path

    def remove_own(self, path: str) -> None:
        """Recursively delete a path claimed by this process. No-op for any other path."""
        if path in _claimed_paths:
            fs, hadoop_path = self._locate(path)
            fs.delete(hadoop_path, True)
            _claimed_paths.discard(path)

    def make_temporary_folder(self, path: str) -> None:
        """Create a directory that is deleted on application exit. No-op if it already exists."""
        fs, hadoop_path = self._locate(path)
        if not fs.exists(hadoop_path) and fs.mkdirs(hadoop_path):
            fs.deleteOnExit(hadoop_path)
