"""Training-ready token matrices, built with best-fit packing to avoid unnecessary document splits.

Follows Ding et al., "Fewer Truncations Improve Language Modeling" (2024). Each task tokenises,
packs and writes its own partition using a bounded buffer. There is no shuffle and therefore no key
skew, and a failed task can simply be retried.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.llm.batches import flatten_bytes, map_batches
from inktrail.llm.tokens import (
    Encoder,
    Vocabulary,
    to_binary_array,
    prepare_for_encoding,
)
from inktrail.sources.files import escape_glob

SEQUENCE_SCHEMA = """
    sequence_length int, n_tokens int, doc_ids array<bigint>, doc_starts array<bigint>,
    cu_seqlens array<int>, input_ids binary, position_ids binary
"""

_TOKENS_PER_BATCH = 1 << 20


def write_token_shards(
    docs: DataFrame,
    output_dir: str,
    vocabulary: Vocabulary,
    seq_len: int = 4096,
    buffer_tokens: int = 1 << 23,
) -> DataFrame:
    """Pack ``docs`` into sequences, write them to a new ``output_dir`` and return the written rows.

    Each Parquet file is a shard for ``load_shard``, with one row per sequence:

    - ``input_ids``: ``seq_len`` unsigned little-endian token ids, padded with the EOS id after the
      first ``n_tokens``;
    - ``position_ids``: ``seq_len`` positions, which restart from 0 with each segment and are 0 in
      the padding;
    - ``cu_seqlens``: the cumulative lengths of the segments, from 0 to ``n_tokens``;
    - ``doc_ids`` and ``doc_starts``: each segment's document and its token offset in that document;
    - ``sequence_id``: unique, but not consecutive.

    Only documents longer than a sequence are split, and no tokens are dropped. Every row is treated
    as a separate document, even duplicates and rows without a ``doc_id``. Null or empty text
    encodes to just the EOS id. Chunks of equal length keep their input order. Empty input produces
    no sequences. Other columns are ignored.
    """
    encoder = Encoder(docs.sparkSession, vocabulary)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer_bytes = buffer_tokens * encoder.dtype.itemsize
        for chunks in _buffer_pieces(encoder.pieces(batches, seq_len), buffer_bytes):
            yield from _pack_sequences(chunks, encoder, seq_len)

    sequences_df = map_batches(
        prepare_for_encoding(docs), pack_partition, SEQUENCE_SCHEMA
    )
    sequences_df = sequences_df.select(
        F.monotonically_increasing_id().alias("sequence_id"), "*"
    )
    sequences_df.write.option("parquet.block.size", 32 << 20).parquet(
        output_dir, compression="zstd"
    )
    return docs.sparkSession.read.schema(sequences_df.schema).parquet(
        escape_glob(output_dir)
    )


class Shard(NamedTuple):
    """Training-ready sequences: token and position id matrices, and each row's segment offsets."""

    input_ids: np.ndarray
    position_ids: np.ndarray
    cu_seqlens: list[np.ndarray]


def load_shard(path: str) -> Shard:
    """Read one file written by ``write_token_shards``, without Spark."""
    table = pq.read_table(path)
    seq_len = table["sequence_length"][0].as_py() if len(table) else 0

    def decode_matrix(col_name: str) -> np.ndarray:
        data, _ = flatten_bytes(
            table[col_name].cast(pa.large_binary()).combine_chunks()
        )
        itemsize = len(data) // (len(table) * seq_len) if seq_len else 2
        return data.view(f"<u{itemsize}").reshape(len(table), seq_len)

    return Shard(
        decode_matrix("input_ids"),
        decode_matrix("position_ids"),
        list(table["cu_seqlens"].to_numpy()),
    )


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack each item, largest first, into the fullest bin it fits; return item indices per bin."""
    bins: list[list[int]] = []
    open_bins = _BinCapacityTree(capacity)
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        if free_space := open_bins.tightest(sizes[item]):
            bin_index = open_bins.take(free_space)
        else:
            bin_index, free_space = len(bins), capacity
            bins.append([])
        bins[bin_index].append(item)
        if free_space > sizes[item]:
            open_bins.put(free_space - sizes[item], bin_index)
    return bins


class _BinCapacityTree:
    """A segment tree that indexes bins by free space. Each node holds its subtree's maximum.

    There is one leaf per free-space value rather than per bin, so the depth is fixed.
    """

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._bins: dict[int, list[int]] = defaultdict(list)

    def tightest(self, size: int) -> int:
        """Return the smallest free space among bins that can fit ``size``, or 0 if none can."""
        if self._largest[1] < size:
            return 0
        node = 1
        while node < self._leaves:
            node = 2 * node + (self._largest[2 * node] < size)
        return node - self._leaves

    def put(self, free_space: int, bin_index: int) -> None:
        self._bins[free_space].append(bin_index)
        self._refresh(free_space)

    def take(self, free_space: int) -> int:
        bin_index = self._bins[free_space].pop()
        self._refresh(free_space)
        return bin_index

    def _refresh(self, free_space: int) -> None:
        node = self._leaves + free_space
        subtree_max = free_space if self._bins[free_space] else 0
        while node and self._largest[node] != subtree_max:
            self._largest[node] = subtree_max
            node, subtree_max = node // 2, max(subtree_max, self._largest[node ^ 1])


def _buffer_pieces(
    batches: Iterable[pa.RecordBatch], buffer_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered_batch.nbytes for buffered_batch in buffer) >= buffer_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _pack_sequences(
    chunks: pa.RecordBatch, encoder: Encoder, seq_len: int
) -> Iterator[pa.RecordBatch]:
    data, offsets = flatten_bytes(chunks["ids"])
    ids = data.view(encoder.dtype)
    offsets = offsets // encoder.dtype.itemsize
    sizes = np.diff(offsets).tolist()
    positions = np.arange(seq_len, dtype="<u2" if seq_len <= 1 << 16 else "<u4")
    for bins in batched(
        best_fit_decreasing(sizes, seq_len), max(1, _TOKENS_PER_BATCH // seq_len)
    ):
        input_ids = np.full(
            (len(bins), seq_len), encoder.vocabulary.end_id, encoder.dtype
        )
        position_ids = np.zeros((len(bins), seq_len), positions.dtype)
        cu_seqlens = [[0] for _ in bins]
        for row, chunk_indices in enumerate(bins):
            for chunk_index in chunk_indices:
                segment = slice(
                    cu_seqlens[row][-1], cu_seqlens[row][-1] + sizes[chunk_index]
                )
                input_ids[row, segment] = ids[
                    offsets[chunk_index] : offsets[chunk_index + 1]
                ]
                position_ids[row, segment] = positions[: sizes[chunk_index]]
                cu_seqlens[row].append(segment.stop)
        chunk_order = np.concatenate(bins)
        bin_offsets = np.cumsum([0, *map(len, bins)])
        row_offsets = np.arange(len(bins) + 1) * seq_len
        yield pa.record_batch(
            {
                "sequence_length": pa.array([seq_len] * len(bins), pa.int32()),
                "n_tokens": pa.array([ends[-1] for ends in cu_seqlens], pa.int32()),
                "doc_ids": pa.ListArray.from_arrays(
                    bin_offsets, chunks["doc_id"].take(chunk_order)
                ),
                "doc_starts": pa.ListArray.from_arrays(
                    bin_offsets, chunks["start"].take(chunk_order)
                ),
                "cu_seqlens": pa.array(cu_seqlens, pa.list_(pa.int32())),
                "input_ids": to_binary_array(input_ids.ravel(), row_offsets),
                "position_ids": to_binary_array(position_ids.ravel(), row_offsets),
            }
        )
