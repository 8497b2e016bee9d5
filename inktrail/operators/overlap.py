"""Exact set-overlap joins that avoid generating all pairs within large groups.

The input is a table of distinct memberships (``member``, ``group``). All joins use prefix
filtering (Chaudhuri, Ganti and Kaushik, 2006): with groups ordered by size, two members that share
t groups must share one that is outside the last t - 1 of both. Each member's largest groups (its
suffix) therefore never generate candidates; they are only used to verify the pairs generated by
its smaller groups (its prefix).
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inktrail.operators.ranking import top_per_group
from inktrail.operators.skew import (
    salted_join,
    repartition_for_fanout,
    with_group_aggregates,
    join_lookups,
)
from inktrail.scratch import materialize, materialize_for_join, stage

# For groups up to this size, generating all pairs is cheaper than a later lookup.
SMALL_GROUP = 32
# Approximate maximum number of a group's members per task on each side of a join.
TILE_MEMBERS = 512
# ``top_partners_by_overlap`` compares groups above this size as a whole, largest first.
GIANT_GROUP = 4096
# Sets up to this size are sorted in one task to find their rarest groups.
SORTABLE_SET = 50_000

_MAX_GIANTS = 64


def overlapping_pairs(memberships: DataFrame, min_shared: int) -> DataFrame:
    """Return pairs ``member_a`` < ``member_b`` with a ``shared`` group count >= ``min_shared``."""
    return _count_pair_overlaps(_with_group_sizes(memberships), min_shared)


def top_partners_by_overlap(
    memberships: DataFrame, min_shared: int, limit: int
) -> DataFrame:
    """Return each member's top ``limit`` partners: ``member``, ``rank``, ``partner``, ``shared``.

    Partners share at least ``min_shared`` groups and are ranked by ``shared`` descending, then by
    ``partner``. When very large groups overlap, nearly all their members are partners, so pairs
    that share only those groups are computed per combination of groups rather than per member.
    """
    with_sizes = _with_group_sizes(memberships)
    large_groups = (
        with_sizes.filter(F.col("size") > GIANT_GROUP)
        .select("group", "size")
        .distinct()
    )
    sizes = [
        row.size for row in large_groups.orderBy(F.desc("size")).take(_MAX_GIANTS + 1)
    ]
    size_cutoff = sizes[-1] if len(sizes) > _MAX_GIANTS else GIANT_GROUP
    partners = _symmetrize_pairs(
        _count_pair_overlaps(with_sizes, min_shared, size_cutoff)
    )
    if len(sizes) >= min_shared:
        in_large_groups = with_sizes.filter(F.col("size") > size_cutoff).select(
            "member", "group"
        )
        partners = partners.unionByName(
            _top_partners_in_large_groups(in_large_groups, min_shared, limit)
        )
        partners = partners.groupBy("member", "partner").agg(
            F.max("shared").alias("shared")
        )
    return top_per_group(partners, ["member"], [F.desc("shared"), "partner"], limit)


def similar_members(
    memberships: DataFrame, threshold: float, min_groups: int = 1
) -> DataFrame:
    """Return all pairs whose sets of groups have a Jaccard similarity of at least ``threshold``.

    The output has ``member_a``, ``member_b``, ``shared`` and ``jaccard``. Members with fewer than
    ``min_groups`` groups are excluded. Identical sets are deduplicated for the comparison.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must lie in (0, 1], not {threshold}")
    memberships = materialize(memberships)
    digest = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "group")).alias(seed) for seed in "ab")
    )
    sets = memberships.groupBy("member").agg(
        digest.alias("group"), F.count("*").alias("length")
    )
    equal_sets = _with_group_sizes(
        sets.filter(F.col("length") >= min_groups), F.min("member").alias("first")
    )
    canonical = equal_sets.filter("member = first").select("member", "size")
    similar = _similar_sets(
        salted_join(memberships, canonical.drop("size"), ["member"]), threshold
    )
    sizes = {
        f"member_{side}": canonical.toDF(f"member_{side}", f"size_{side}")
        for side in "ab"
    }
    similar = materialize(join_lookups(materialize_for_join(similar), **sizes))

    def expand_members(side: str) -> DataFrame:
        """Expand one side of each pair of similar sets to its members, with the pair as join key."""
        pairs = similar.select(f"member_{side}", F.struct("*"), "size_a", "size_b")
        pairs = pairs.toDF("first", "group", "proposers", "size")
        return salted_join(equal_sets.select("first", "member"), pairs, ["first"]).drop(
            "first"
        )

    cross_set_pairs = _tiled_join(
        expand_members("a"), expand_members("b"), "proposers"
    ).selectExpr(
        "least(member_a, member_b) AS member_a",
        "greatest(member_a, member_b) AS member_b",
        "group.shared",
        "group.jaccard",
    )
    return cross_set_pairs.union(
        _candidate_pairs(equal_sets).selectExpr(
            "member_a", "member_b", "length_a", "1D"
        )
    )


def _similar_sets(memberships: DataFrame, threshold: float) -> DataFrame:
    """Find similar sets by joining on their rarest groups, with the filters of Xiao et al. (2008)."""
    num, denom = Fraction(str(threshold)).limit_denominator(10_000).as_integer_ratio()

    def meets_threshold(shared: Column) -> Column:
        return shared * (num + denom) >= (F.col("length_a") + F.col("length_b")) * num

    with_sizes = _with_group_sizes(memberships)
    sets = with_group_aggregates(with_sizes, ["member"], F.count("*").alias("length"))
    sets = sets.filter("size > 1")
    largest_first = Window.partitionBy("member").orderBy(
        F.desc("size"), F.desc("group")
    )
    is_sortable = F.col("length") <= SORTABLE_SET
    # ``rest`` is an upper bound on a pair's overlap if this is its rarest shared group.
    prefix = sets.filter(is_sortable).withColumn(
        "rest", F.row_number().over(largest_first)
    )
    prefix = prefix.unionByName(
        sets.filter(~is_sortable).withColumn("rest", F.col("length"))
    )
    prefix = prefix.filter(F.col("rest") * denom >= F.col("length") * num).drop("size")
    # The overlap covers a larger fraction of the smaller set, so that side needs a shorter prefix.
    in_short_prefix = F.col("rest") * (num + denom) >= 2 * F.col("length") * num
    prefix = _with_group_sizes(prefix, F.count_if(in_short_prefix).alias("proposers"))
    prefix = prefix.filter("size > 1 AND proposers > 0")

    pair_keys = ["member_a", "member_b", "length_a", "length_b"]
    pairs = _tiled_join(prefix.filter(in_short_prefix), prefix, "proposers")
    pairs = pairs.filter(
        "length_a < length_b OR length_a = length_b AND member_a < member_b"
    )
    candidates = materialize_for_join(
        pairs.filter(meets_threshold(F.least("rest_a", "rest_b")))
        .select(*pair_keys)
        .distinct()
    )
    probes = salted_join(
        candidates,
        _suffix_member_columns(with_sizes.select("member", "group"), "a"),
        ["member_a"],
    )
    matches = probes.join(
        _suffix_member_columns(with_sizes, "b"), ["member_b", "group"], "semi"
    )
    overlaps = matches.groupBy(*pair_keys).agg(F.count("*").alias("shared"))
    return overlaps.filter(meets_threshold(F.col("shared"))).selectExpr(
        "member_a",
        "member_b",
        "shared",
        "shared / (length_a + length_b - shared) AS jaccard",
    )


def _with_group_sizes(memberships: DataFrame, *totals: Column) -> DataFrame:
    size = F.count("*").alias("size")
    return materialize(
        with_group_aggregates(
            materialize_for_join(memberships), ["group"], size, *totals
        )
    )


def _suffix_member_columns(rows: DataFrame, side: str) -> DataFrame:
    """Suffix the columns that describe a member, for one side of a self-join."""
    names = [
        name for name in rows.columns if name not in ("group", "size", "proposers")
    ]
    return rows.withColumnsRenamed({name: f"{name}_{side}" for name in names})


def _tiled_join(left: DataFrame, right: DataFrame, left_size_col: str) -> DataFrame:
    """Join prefix-filtered memberships on ``group``, in tiles of bounded size.

    Both inputs must have each group's left (``left_size_col``) and right (``size``) row counts.
    """
    size_cols = {"a": left_size_col, "b": "size"}
    num_tiles = {
        side: F.ceil(F.col(name) / TILE_MEMBERS) for side, name in size_cols.items()
    }
    join_keys = ["group", "tile_a", "tile_b"]

    def assign_tiles(rows: DataFrame, side: str, other: str) -> DataFrame:
        rows = _suffix_member_columns(rows, side)
        rows = rows.withColumn(
            f"tile_{side}", F.pmod(F.xxhash64(f"member_{side}"), num_tiles[side])
        )
        rows = rows.withColumn(
            f"tile_{other}", F.explode(F.sequence(F.lit(0), num_tiles[other] - 1))
        )
        return repartition_for_fanout(rows.drop("size", left_size_col), *join_keys)

    return (
        assign_tiles(left, "a", "b")
        .hint("merge")
        .join(assign_tiles(right, "b", "a"), join_keys)
    )


def _candidate_pairs(memberships: DataFrame) -> DataFrame:
    shared = memberships.filter("size > 1")
    return _tiled_join(shared, shared, "size").filter("member_a < member_b")


def _count_pair_overlaps(
    memberships: DataFrame, min_shared: int, size_cutoff: float = float("inf")
) -> DataFrame:
    """Return pairs sharing at least ``min_shared`` groups, including one of size <= ``size_cutoff``."""
    large_groups = memberships.filter(F.col("size") > min(SMALL_GROUP, size_cutoff))
    largest_first = [F.desc("size"), F.desc("group")]
    suffixes = top_per_group(
        large_groups, ["member"], largest_first, min_shared + _MAX_GIANTS
    )
    suffixes = suffixes.filter(
        (F.col("rank") < min_shared) | (F.col("size") > size_cutoff)
    )
    suffixes = stage(
        suffixes.groupBy("member").agg(
            F.collect_list("group").alias("held"),
            F.min(F.struct("size", "group")).alias("cut"),
        )
    )
    if not suffixes.count:
        overlaps = (
            _candidate_pairs(memberships)
            .groupBy("member_a", "member_b")
            .agg(F.count("*").alias("shared"))
        )
        return overlaps.filter(F.col("shared") >= min_shared)

    prefixes = (
        salted_join(memberships, suffixes.rows, ["member"], "left")
        .filter(F.col("cut").isNull() | (F.struct("size", "group") < F.col("cut")))
        .select(
            "member", "group", F.coalesce(F.array_size("held"), F.lit(0)).alias("spare")
        )
    )
    candidates = (
        _candidate_pairs(_with_group_sizes(prefixes))
        .groupBy("member_a", "member_b")
        .agg(
            F.count("*").alias("met"),
            F.max(F.greatest("spare_a", "spare_b")).alias("spare"),
        )
        .filter(F.col("met") + F.col("spare") >= min_shared)
    )
    overlaps = _add_suffix_overlap(
        materialize_for_join(candidates), suffixes.rows, large_groups
    )
    return overlaps.filter(F.col("shared") >= min_shared)


def _add_suffix_overlap(
    candidates: DataFrame, suffixes: DataFrame, large_groups: DataFrame
) -> DataFrame:
    """Add the suffix overlap to each candidate pair's prefix overlap.

    Shared groups before the earlier of the two prefix cutoffs are already counted. The rest are in
    the suffix of the member with that cutoff, and are looked up for the other member.
    """
    suffixes_a = _suffix_member_columns(suffixes, "a")
    suffixes_b = _suffix_member_columns(suffixes, "b")
    candidates = join_lookups(
        candidates, "left", member_a=suffixes_a, member_b=suffixes_b
    )
    use_suffix_a = F.expr("cut_b IS NULL OR cut_a <= cut_b")
    probes = candidates.select(
        "member_a",
        "member_b",
        "met",
        F.when(use_suffix_a, F.col("member_b"))
        .otherwise(F.col("member_a"))
        .alias("member"),
        F.explode_outer(
            F.when(use_suffix_a, F.col("held_a")).otherwise(F.col("held_b"))
        ).alias("group"),
    )
    return (
        probes.join(large_groups, ["member", "group"], "left")
        .groupBy("member_a", "member_b")
        .agg((F.max("met") + F.count("size")).alias("shared"))
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    stack_expr = "stack(2, member_a, member_b, member_b, member_a) AS (member, partner)"
    return pairs.selectExpr(stack_expr, "shared")


def _top_partners_in_large_groups(
    memberships: DataFrame, min_shared: int, limit: int
) -> DataFrame:
    """Return each member's top partners, counting only very large groups.

    Members with the same signature (``kind``, their set of these groups) are interchangeable. They
    have the same top partners, and only the first ``limit`` + 1 can be anyone's top partner.
    """
    signatures = memberships.groupBy("member").agg(
        F.sort_array(F.collect_list("group")).alias("kind")
    )
    signatures = materialize(signatures.filter(F.size("kind") >= min_shared))
    unique_signatures = signatures.select(F.col("kind").alias("member")).distinct()
    overlaps = overlapping_pairs(
        unique_signatures.withColumn("group", F.explode("member")), min_shared
    )
    overlaps = _symmetrize_pairs(overlaps).unionByName(
        unique_signatures.selectExpr(
            "member", "member AS partner", "size(member) AS shared"
        )
    )
    top_members = top_per_group(signatures, ["kind"], ["member"], limit + 1)
    candidates = overlaps.toDF("kind", "other", "shared").join(
        top_members.selectExpr("kind AS other", "member AS partner"), "other"
    )
    top_candidates = top_per_group(
        candidates.drop("other"), ["kind"], [F.desc("shared"), "partner"], limit + 1
    )
    partners = salted_join(signatures, top_candidates, ["kind"]).filter(
        "member <> partner"
    )
    return partners.select("member", "partner", "shared")
