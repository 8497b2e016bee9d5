"""A token-group matrix (Li, Yu and Koudas, 2021), stored in Spark as one row per group.

Similar sets are grouped together. Each group stores the union of their tokens and a token bitmap
per member. A query's overlap with the union is an upper bound on its overlap with any member, so it
is used to prune whole groups. The grouping affects performance, never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import floor
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from inktrail.llm.batches import map_batches, sorted_distinct
from inktrail.llm.shingles import Similarity
from inktrail.operators.skew import find_hot_keys, salted_join, join_lookups
from inktrail.scratch import materialize

# Approximate member and token limits per group. Larger groups are split by hash.
GROUP_MEMBERS = 512
GROUP_TOKENS = 1 << 18

_GROUP = """
    group bigint, sets array<bigint>, sizes array<bigint>, copies array<bigint>,
    token_union array<bigint>, bits binary, probes array<bigint>, leads array<bigint>
"""
# Matrix products over this many columns are exact in float32 and use little memory.
_COLUMNS_AT_ONCE = 4096
_ROWS_PER_BATCH = 1 << 16
_COMMONEST = 1 << 62


class GroupMembers(NamedTuple):
    """Set ids, set sizes and document counts for a subset of a group's members."""

    sets: np.ndarray
    sizes: np.ndarray
    copies: np.ndarray


class GroupOverlap(NamedTuple):
    """The exact query-by-member ``overlap`` matrix and a mask of matching pairs (``linked``)."""

    queries: GroupMembers
    members: GroupMembers
    overlap: np.ndarray
    linked: np.ndarray


def filter_shared_tokens(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Keep ``tokens`` found in multiple sets, rarest first, and drop sets with too few to match.

    ``sets`` is a materialized DataFrame with ``set``, ``size``, ``copies`` and ``tokens`` columns.
    """
    postings_df = sets.selectExpr("set", "explode(tokens) AS token")
    # Hot tokens are too frequent for one task, so skip counting them and sort them last.
    hot_df, cold_df = find_hot_keys(postings_df, ["token"]).split(
        postings_df, ["token"]
    )
    counts_df = cold_df.withColumn(
        "count", F.count("*").over(Window.partitionBy("token"))
    )
    shared_df = counts_df.where("count > 1").union(
        hot_df.withColumn("count", F.lit(_COMMONEST))
    )
    sorted_tokens = F.sort_array(F.collect_list(F.struct("count", "token")))[
        "token"
    ].alias("tokens")
    ranked_df = (
        shared_df.repartition("set")
        .groupBy("set")
        .agg(sorted_tokens)
        .join(sets.drop("tokens"), "set")
    )
    return ranked_df.where(f"size(tokens) >= {similarity.least_overlap('size')}")


def build_groups(ranked_df: DataFrame, similarity: Similarity) -> DataFrame:
    """Build and materialize groups from the materialized output of ``filter_shared_tokens``."""
    # Group by mid-frequency tokens: a set's rarest are edits and its most frequent are boilerplate.
    typical_tokens = (
        "slice(tokens, int(size(tokens) DIV 4) + 1, int(size(tokens) DIV 2) + 1)"
    )
    blocking_key = f"xxhash64(array_min(transform({typical_tokens}, t -> xxhash64(t))), floor(log2(size)))"
    ranked_df = ranked_df.withColumn("family", F.expr(blocking_key))
    load_factor = F.greatest(F.count("*") / GROUP_MEMBERS, F.sum("size") / GROUP_TOKENS)
    oversized_df = (
        ranked_df.groupBy("family")
        .agg(F.ceil(load_factor).alias("parts"))
        .where("parts > 1")
    )
    grouped_df = (
        salted_join(ranked_df, materialize(oversized_df), ["family"], "left")
        .groupBy("family", F.pmod(F.xxhash64("set"), "parts"))
        .agg(
            F.collect_list(F.struct("set", "size", "copies", "tokens")).alias("members")
        )
    )
    schema = to_arrow_schema(StructType.fromDDL(_GROUP))

    def serialize_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                _serialize_group(members.values, similarity)
                for members in batch["members"]
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    return materialize(
        map_batches(grouped_df.select("members"), serialize_groups, _GROUP)
    )


def probe_groups(
    groups_df: DataFrame,
    similarity: Similarity,
    result_fn: Callable[[GroupOverlap], tuple],
    *columns: str,
) -> DataFrame:
    """Query every group with every set and return the bigint ``columns`` from ``result_fn``.

    Each matching pair is seen exactly once. A group's members are shuffled and compared together,
    so a cluster of n near-duplicates produces (n / ``GROUP_MEMBERS``)^2 rows rather than n^2.
    """
    payload = F.struct("sets", "sizes", "copies", "token_union", "bits")
    lookups = {
        side: groups_df.select("group", payload).toDF(side, f"{side}_group")
        for side in "ab"
    }
    cross_pairs_df = join_lookups(
        materialize(find_candidate_group_pairs(groups_df, similarity)), **lookups
    )
    self_pairs_df = groups_df.where("size(sets) > 1").select(payload.alias("a_group"))
    pairs_df = cross_pairs_df.select("a_group", "b_group").unionByName(
        self_pairs_df, allowMissingColumns=True
    )

    def compare_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results, n_rows = [], 0
        for batch in batches:
            for query_group, target_group in zip(batch["a_group"], batch["b_group"]):
                group_overlap = _open(query_group, target_group, similarity)
                if group_overlap.linked.any():
                    results.append(np.array(result_fn(group_overlap), np.int64))
                    n_rows += results[-1].shape[1]
                if n_rows >= _ROWS_PER_BATCH:
                    yield pa.record_batch(list(np.hstack(results)), names=columns)
                    results, n_rows = [], 0
        if results:
            yield pa.record_batch(list(np.hstack(results)), names=columns)

    return map_batches(
        pairs_df, compare_groups, ", ".join(f"{name} bigint" for name in columns)
    )


def find_candidate_group_pairs(
    groups_df: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the group pairs (``a`` < ``b``) that are candidates for the full overlap bound check.

    Prefix filtering joins only on each member's rarest tokens: a group with none of them is missing
    too many tokens to match. The smaller set in a pair uses its shorter index prefix (``leads``)
    and the larger uses its probe prefix (``probes``) (Xiao et al., 2008).
    """
    size_bounds = "array_min(sizes)", "array_max(sizes)"
    probe_df, index_df = (
        groups_df.selectExpr(f"explode({prefix_col})", "group", *size_bounds).toDF(
            "token", side, f"{side}_min", f"{side}_max"
        )
        for side, prefix_col in (("a", "probes"), ("b", "leads"))
    )
    join_cost_df = probe_df.groupBy("token").agg(F.pow(F.count("*"), 2).alias("pairs"))
    return (
        salted_join(
            probe_df,
            index_df,
            ["token"],
            hot=find_hot_keys(join_cost_df, ["token"], weight="pairs"),
        )
        .where(
            f"a <> b AND b_min <= a_max AND b_max >= {similarity.least_overlap('a_min')}"
        )
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _serialize_group(members: pa.StructArray, similarity: Similarity) -> dict:
    sets, sizes, copies = (
        members.field(name).to_numpy() for name in ("set", "size", "copies")
    )
    tokens = [token_list.values.to_numpy() for token_list in members.field("tokens")]
    union = sorted_distinct(np.concatenate(tokens))
    probe_fraction = 1 - similarity.ratio
    index_fraction = 2 / (1 + similarity.ratio) - 1
    bits, probe_prefixes, index_prefixes = [], [], []
    for size, member_tokens in zip(sizes.tolist(), tokens):
        token_mask = np.zeros(len(union), bool)
        token_mask[union.searchsorted(member_tokens)] = True
        bits.append(np.packbits(token_mask).tobytes())
        n_unshared = size - len(member_tokens)
        probe_prefixes.append(
            member_tokens[: floor(size * probe_fraction) + 1 - n_unshared]
        )
        index_prefixes.append(
            member_tokens[: max(0, floor(size * index_fraction) + 1 - n_unshared)]
        )
    return {
        "group": sets.min(),
        "sets": sets,
        "sizes": sizes,
        "copies": copies,
        "token_union": union,
        "bits": b"".join(bits),
        "probes": sorted_distinct(np.concatenate(probe_prefixes)),
        "leads": sorted_distinct(np.concatenate(index_prefixes)),
    }


def _open(
    query_group: pa.StructScalar, target_group: pa.StructScalar, similarity: Similarity
) -> GroupOverlap:
    """Compute exact overlaps between two groups, after pruning members using the token unions.

    If ``target_group`` is null, compare ``query_group`` with itself.
    """
    groups = [query_group, target_group if target_group.is_valid else query_group]
    unions = [group["token_union"].values.to_numpy() for group in groups]
    shared_tokens, *column_indices = np.intersect1d(
        *unions, assume_unique=True, return_indices=True
    )
    (queries, query_bits), (members, member_bits) = (
        _filter_candidate_members(group, indices, similarity)
        for group, indices in zip(groups, column_indices)
    )
    overlap = np.zeros((len(query_bits), len(member_bits)), np.int64)
    for start in range(0, len(shared_tokens) if overlap.size else 0, _COLUMNS_AT_ONCE):
        left, right = (
            indices[start : start + _COLUMNS_AT_ONCE] for indices in column_indices
        )
        overlap += (
            _unpack_bits(query_bits, left) @ _unpack_bits(member_bits, right).T
        ).astype(np.int64)
    is_match = similarity.holds(overlap, queries.sizes[:, None], members.sizes)
    return GroupOverlap(
        queries,
        members,
        overlap,
        is_match if target_group.is_valid else np.triu(is_match, 1),
    )


def _filter_candidate_members(
    group: pa.StructScalar, column_indices: np.ndarray, similarity: Similarity
) -> tuple[GroupMembers, np.ndarray]:
    """Return the members, and their bitmaps, whose overlap upper bound meets the threshold.

    ``column_indices`` selects the tokens that are also in the other group's union.
    """
    members = GroupMembers(
        *(group[name].values.to_numpy() for name in GroupMembers._fields)
    )
    bits = np.frombuffer(group["bits"].as_buffer(), np.uint8).reshape(
        len(members.sets), -1
    )
    in_union = np.zeros(8 * bits.shape[1], bool)
    in_union[column_indices] = True
    max_overlap = np.bitwise_count(bits & np.packbits(in_union)).sum(
        axis=1, dtype=np.int64
    )
    is_candidate = similarity.holds(max_overlap, members.sizes, max_overlap)
    return GroupMembers(*(field[is_candidate] for field in members)), bits[is_candidate]


def _unpack_bits(bits: np.ndarray, column_indices: np.ndarray) -> np.ndarray:
    masks = (0x80 >> (column_indices & 7)).astype(np.uint8)
    return (bits[:, column_indices >> 3] & masks != 0).astype(np.float32)
