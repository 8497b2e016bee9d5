"""Sequence packing that balances compute cost to avoid stragglers during training.

Attention cost is quadratic in document length, so two full sequences can differ widely in cost.
Tokenised pieces are materialized once and hash-partitioned into shards, each a random sample of
the corpus. Every shard is then balanced independently.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from heapq import heapify, heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.llm.batches import flatten_bytes, map_batches
from inktrail.llm.tokens import (
    PIECES,
    Encoder,
    Vocabulary,
    to_binary_array,
    prepare_for_encoding,
)
from inktrail.scratch import stage

PLACEMENT_SCHEMA = """
    doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint,
    offset bigint, cost double, ids binary
"""


@dataclass(frozen=True)
class AttentionCost:
    """Causal transformer cost for one document, in units of one token's non-attention cost.

    Per token, a layer takes 24 * width^2 operations for its weight matrices and 2 * width * length
    for attention (Kaplan et al., 2020).
    """

    model_width: int = 1024

    def __call__(self, length):
        return length + length * length / (12 * self.model_width)


def pack_balanced(
    docs: DataFrame,
    vocabulary: Vocabulary,
    length: int = 4096,
    cost: AttentionCost = AttentionCost(),
    min_cut: int = 32,
    shard_tokens: int = 1 << 21,
) -> DataFrame:
    """Pack ``docs`` into sequences of at most ``length`` tokens, returning one row per piece.

    A piece covers ``length`` of its document's ``doc_tokens`` tokens, beginning at ``start``, and
    stores them in ``ids`` as little-endian uint32. It sits at ``offset`` in its sequence, whose
    pieces are contiguous. Documents are split if they exceed the sequence length, or as described
    in ``balance``.

    Every row is packed, including duplicates and rows without a ``doc_id``. A null or empty text
    yields only the end token, and empty input yields no pieces. Other columns are ignored.
    """
    encoder = Encoder(docs.sparkSession, vocabulary)
    dtype = encoder.dtype
    pieces = map_batches(
        prepare_for_encoding(docs),
        lambda batches: encoder.pieces(batches, length),
        PIECES,
    )
    # Staging keeps row ids stable across retries. Hashing them spreads duplicates across shards.
    numbered = pieces.withColumn("serial", F.monotonically_increasing_id())
    staged = stage(numbered, codec="zstd", size=F.sum(F.octet_length("ids")))
    n_shards = (staged.figures["size"] or 0) // (dtype.itemsize * shard_tokens) + 1
    sharded = staged.rows.withColumn(
        "shard", F.pmod(F.xxhash64("serial"), F.lit(n_shards))
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [(name, "ascending") for name in ("doc_id", "start", "serial")]
        )
        data, bounds = flatten_bytes(shard["ids"].combine_chunks())
        ids = data.view(dtype)
        bounds = bounds // dtype.itemsize
        placements = balance(np.diff(bounds).tolist(), length, cost, min_cut)
        sequence, offset, item, item_offset, size = np.array(
            sorted(placements), np.int64
        ).T
        starts = bounds[item] + item_offset
        packed = np.concatenate(
            [ids[a:b] for a, b in zip(starts, starts + size)], dtype="<u4"
        )
        return pa.table(
            {
                "doc_id": shard["doc_id"].take(item),
                "start": shard["start"].to_numpy()[item] + item_offset,
                "length": size,
                "doc_tokens": shard["doc_tokens"].take(item),
                "sequence_id": (shard["shard"][0].as_py() << 32) + sequence,
                "offset": offset,
                "cost": cost(size),
                "ids": to_binary_array(packed, np.append(0, np.cumsum(size))),
            }
        )

    return sharded.groupBy("shard").applyInArrow(pack_shard, PLACEMENT_SCHEMA)


class Placement(NamedTuple):
    """``size`` tokens of ``item``, from index ``skipped``, placed at ``offset`` in ``sequence``."""

    sequence: int
    offset: int
    item: int
    skipped: int
    size: int


def balance(
    sizes: Sequence[int], capacity: int, cost: AttentionCost, min_cut: int
) -> list[Placement]:
    """Greedily assign each item, longest first, to the lowest-cost sequence with enough space.

    Starts with the minimum number of sequences that could hold all items. An item that fits nowhere
    is split to fill the sequence with the most free space. If either part would be shorter than
    ``min_cut``, it starts a new sequence instead. Ties go to the lower item and sequence index.
    """
    pending = [(-size, item, 0) for item, size in enumerate(sizes)]
    heapify(pending)
    n_sequences = -(-sum(sizes) // capacity)
    free_space = [capacity] * n_sequences
    costs = [0.0] * n_sequences
    # Item sizes never increase, so a sequence stays in this heap until items are short enough to fit.
    space_heap = [(-capacity, sequence) for sequence in range(n_sequences)]
    cost_heap: list[tuple[float, int]] = []
    placements = []
    while pending:
        neg_size, item, item_offset = heappop(pending)
        size = -neg_size
        while space_heap and -space_heap[0][0] >= size:
            sequence = heappop(space_heap)[1]
            heappush(cost_heap, (costs[sequence], sequence))
        if cost_heap:
            sequence = heappop(cost_heap)[1]
        elif space_heap and min_cut <= -space_heap[0][0] <= size - min_cut:
            sequence = heappop(space_heap)[1]
            heappush(
                pending,
                (free_space[sequence] - size, item, item_offset + free_space[sequence]),
            )
            size = free_space[sequence]
        else:
            sequence = len(free_space)
            free_space.append(capacity)
            costs.append(0.0)
        placements.append(
            Placement(
                sequence, capacity - free_space[sequence], item, item_offset, size
            )
        )
        free_space[sequence] -= size
        costs[sequence] += cost(size)
        if free_space[sequence]:
            heappush(space_heap, (-free_space[sequence], sequence))
    return placements
