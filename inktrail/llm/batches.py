"""Utilities for processing Arrow batches of text with bounded memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Vectorised operations need roughly 30 times the input text size in working memory.
SLICE_BYTES = 2 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Batches = Iterable[pa.RecordBatch]


def map_texts(
    text_col: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to the ``text_slices`` of a column as an Arrow UDF of type ``return_type``."""
    _limit_batch_size(SparkSession.active())

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(texts[text_slice]) for text_slice in text_slices(texts)]
        )
        _release_memory()
        return results

    return F.arrow_udf(apply_to_slices, return_type)(text_col)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` in batches of about ``SLICE_BYTES``."""
    _limit_batch_size(df.sparkSession)

    def apply_to_batches(batches: Batches) -> Batches:
        for batch in func(batches):
            yield batch
            _release_memory()

    return df.mapInArrow(apply_to_batches, schema)


def _release_memory() -> None:
    """Release unused pool memory so that workers reused across jobs don't retain peak usage."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _limit_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already set, as each task holds several off-heap copies."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, SLICE_BYTES)


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into slices of about ``SLICE_BYTES``, keeping each text intact."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.unique((np.cumsum(sizes) - sizes) // SLICE_BYTES, return_index=True)[
        1
    ].tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets, treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text's bytes without copying the whole batch, treating nulls as empty."""
    data, offsets = flatten_bytes(texts)
    return (data[start:end].tobytes() for start, end in zip(offsets, offsets[1:]))


def word_hashes(text: bytes) -> np.ndarray:
    """Split the text on ASCII whitespace and return a 64-bit hash of each word."""
    words = text.split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of ``window_size`` consecutive ``word_hashes``."""
    num_windows = max(0, len(hashes) - window_size + 1)
    windows = hashes[:num_windows]
    for offset in range(1, window_size):
        windows = (windows ^ (windows >> np.uint64(29))) * _HASH_MULTIPLIER + hashes[
            offset : offset + num_windows
        ]
    return windows


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate like ``numpy.unique``, but several times faster for one text's hashes."""
    sorted_values = np.sort(values)
    return np.concatenate(
        [sorted_values[:1], sorted_values[1:][sorted_values[1:] != sorted_values[:-1]]]
    )
