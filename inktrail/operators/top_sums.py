"""Top-k items by count summed across lists, without replicating full lists to every requester.

Implements the three-phase threshold algorithm of Cao and Wang (2004). Each requester (``asker``)
first gets the head of each list and an upper bound for its tail. Tails are searched only when the
bounds leave the top k undecided, and exact counts are fetched only for the remaining candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from inktrail.operators.ranking import SortOrder, top_per_group
from inktrail.operators.skew import SaltedPartitioning, find_hot_keys, salted_join
from inktrail.scratch import materialize, stage

# Minimum number of top entries per list that are joined to each requester.
HEAD_ENTRIES = 32


def top_k_sums(
    requests: DataFrame, lists: DataFrame, tie_breakers: SortOrder, rows: int
) -> DataFrame:
    """Return the exact top ``rows`` sums per ``asker``, with ``rank``, ``item`` and ``count``.

    ``requests`` has distinct pairs of ``asker`` and ``list``. ``lists`` has a positive ``count``
    per ``list`` and non-null ``item``. Both are read several times. ``tie_breakers`` orders equal
    counts.
    """
    order = [F.desc("count"), *tie_breakers]
    head_size = max(HEAD_ENTRIES, rows)

    def aggregate_top_k(entries: DataFrame) -> DataFrame:
        sums = entries.groupBy("asker", "item").agg(F.sum("count").alias("count"))
        return top_per_group(sums, ["asker"], order, rows)

    staged_heads = stage(
        top_per_group(lists, ["list"], order, head_size + 1), deepest=F.max("rank")
    )
    heads = staged_heads.rows.filter(F.col("rank") <= head_size)
    head_entries = salted_join(requests, heads, ["list"]).select(
        "asker", "item", "count"
    )
    partitioning = SaltedPartitioning(
        "asker", "item", find_hot_keys(requests, ["asker"])
    )
    ranked = _rank_sums(head_entries, partitioning, order, rows)
    if (staged_heads.figures["deepest"] or 0) <= head_size:
        return top_per_group(
            ranked.filter("leads").select(*head_entries.columns), ["asker"], order, rows
        )

    # A tail holds the entries after a list's head, and ``rest`` is its maximum count.
    tails = materialize(lists.join(heads, ["list", "item"], "anti"))
    tail_bounds = tails.groupBy("list").agg(
        F.max("count").alias("rest"), F.count("*").alias("left")
    )
    tail_requests = materialize(salted_join(requests, tail_bounds, ["list"]))
    tail_stats = tail_requests.groupBy("asker").agg(
        F.sum("rest").alias("slack"),
        F.count("*").alias("lists"),
        F.sum("left").alias("entries"),
    )
    tail_stats = materialize(tail_stats)
    # Prune sums that can't reach the threshold in the task that computes them, before writing.
    partial_sums = partitioning.join(ranked, tail_stats, "left").filter(
        "leads OR count + slack >= bar"
    )
    partial_sums = materialize(partial_sums.select(*head_entries.columns))
    thresholds = top_per_group(partial_sums, ["asker"], order, rows)
    thresholds = thresholds.groupBy("asker").agg(F.min("count").alias("bar"))
    requester_stats = materialize(
        thresholds.join(tail_stats, "asker", "left").fillna(0)
    )

    candidates = salted_join(partial_sums, requester_stats, ["asker"]).filter(
        "count + slack >= bar"
    )
    candidates = candidates.select("asker", "item", "count").union(
        _find_tail_candidates(tail_requests, requester_stats, tails)
    )
    candidates = materialize(
        candidates.groupBy("asker", "item").agg(F.max("count").alias("count"))
    )
    return aggregate_top_k(
        candidates.unionByName(
            _fetch_tail_entries(candidates, tail_requests, requester_stats, tails)
        )
    )


def _rank_sums(
    entries: DataFrame, partitioning: SaltedPartitioning, order: SortOrder, rows: int
) -> DataFrame:
    """Sum counts per requester and item, adding a top-k flag (``leads``) and threshold (``bar``).

    A requester with very many lists is ranked separately per salt. These local thresholds never
    exceed its overall threshold.
    """
    sums = (
        partitioning.gather(entries)
        .groupBy(*partitioning.keys, "item")
        .agg(F.sum("count").alias("count"))
    )
    window = Window.partitionBy(*partitioning.keys).orderBy(*order)
    window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    is_top_k = F.row_number().over(window) <= rows
    threshold = F.nth_value("count", max(rows, 1)).over(window)
    return sums.withColumns({"leads": is_top_k, "bar": threshold})


def _find_tail_candidates(
    tail_requests: DataFrame, requester_stats: DataFrame, tails: DataFrame
) -> DataFrame:
    """Find items that could reach the threshold without appearing in any list's head.

    Such an item must meet at least one list's proportional share of the threshold. With only one
    truncated list there are none, since that list's head outranks its tail.
    """
    unresolved = salted_join(
        tail_requests, requester_stats.filter("lists > 1 AND slack >= bar"), ["asker"]
    )
    # Bucket counts by bit length (``level``) to turn a range lookup into an equi-join.
    levels_expr = "sequence(length(bin(greatest(floor(rest * (bar / slack)), 1))), length(bin(rest)))"
    lookup_keys = unresolved.selectExpr(
        "asker", "list", f"explode({levels_expr}) AS level"
    )
    bucketed_tails = tails.withColumn("level", F.length(F.bin("count")))
    return salted_join(lookup_keys, bucketed_tails, ["list", "level"]).selectExpr(
        "asker", "item", "0L"
    )


def _fetch_tail_entries(
    candidates: DataFrame,
    tail_requests: DataFrame,
    requester_stats: DataFrame,
    tails: DataFrame,
) -> DataFrame:
    """Look up the candidates' tail counts, or fetch entire tails when that takes fewer rows."""
    strategies = candidates.groupBy("asker").count().join(requester_stats, "asker")
    strategies = strategies.selectExpr(
        "asker", "double(count) * lists > entries AS takes_all"
    )
    tail_requests = materialize(
        salted_join(tail_requests.select("asker", "list"), strategies, ["asker"])
    )
    lookup_keys = salted_join(
        candidates.drop("count"), tail_requests.filter("NOT takes_all"), ["asker"]
    )
    matched_entries = salted_join(lookup_keys, tails, ["list", "item"])
    full_tails = salted_join(tail_requests.filter("takes_all"), tails, ["list"])
    return matched_entries.unionByName(full_tails).select("asker", "item", "count")
