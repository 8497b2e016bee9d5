"""Exact Jaccard similarity self-join on word shingles, and near-duplicate removal built on it.

1. Collapse all documents with identical shingle sets into a single set.
2. Prune sets whose lowest tokens are nearly all unique, since they cannot match another set. This
   covers most of a corpus, and the full sets of pruned documents are never stored or shuffled.
3. Collapse equivalent sets, which differ only in tokens that no other set has, such as a date.
4. Index the remaining sets in a token-group matrix (``token_groups``) to find all similar pairs.
5. Compute connected components from the link counts and spanning forest of each probed group.

Every row is treated as a document, even if it is a duplicate or its ``doc_id`` is null or not
unique. Two documents are linked if their similarity is at or above the threshold. A text without
words is never linked.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.graph.components import connected_components
from inktrail.graph.structure import Graph
from inktrail.llm.documents import doc_key, drop_documents, select_documents, with_texts
from inktrail.llm.shingles import Similarity
from inktrail.llm.token_groups import (
    GroupOverlap,
    build_groups,
    probe_groups,
    filter_shared_tokens,
)
from inktrail.operators.selective import exclude_by_keys
from inktrail.operators.skew import find_hot_keys, salted_join, with_group_aggregates
from inktrail.scratch import materialize, materialize_scope_result, scratch_scope


class SimilarPairs(NamedTuple):
    """``members`` maps each ``doc_id`` to its ``set``; ``pairs`` lists linked sets (``a < b``)."""

    members: DataFrame
    pairs: DataFrame


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> SimilarPairs:
    """Return all similar pairs of distinct sets, with their ``overlap`` and ``jaccard`` similarity.

    Near-duplicates can produce a very large number of pairs; ``near_duplicates`` never lists them.
    """
    with scratch_scope():
        summaries, distinct_sets, candidates = _find_candidate_sets(docs, similarity)
        groups = build_groups(candidates, similarity)
        pairs = probe_groups(
            groups, similarity, _extract_pairs, "a", "b", "overlap", "together"
        )
        pairs = pairs.selectExpr(
            "a", "b", "overlap", "overlap / (together - overlap) AS jaccard"
        )
        members = salted_join(
            summaries, distinct_sets.select("digest", "set"), ["digest"]
        )
        return SimilarPairs(
            materialize_scope_result(members.select("doc_id", "set")),
            materialize_scope_result(pairs),
        )


def near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Assign each row of ``docs`` to a near-duplicate component. Extra columns are ignored.

    Returns ``doc_id``, ``doc_key``, the set size ``n_shingles``, the component's smallest non-null
    id ``component_id``, the linked document count ``n_links``, and ``is_first``, which is true for
    the component's document with the smallest id and for any identical rows.
    """
    with scratch_scope():
        summaries, distinct_sets, candidates = _find_candidate_sets(docs, similarity)
        linked_sets = _label_linked_sets(candidates, similarity)
        duplicate_sets = distinct_sets.join(linked_sets, "set", "left").filter(
            "copies > 1 OR links > 0"
        )
        duplicate_sets = materialize(
            duplicate_sets.withColumn("label", F.coalesce("label", "set"))
        )
        with_canonical_doc = with_group_aggregates(
            duplicate_sets, ["label"], F.min("lowest").alias("leader")
        )
        assignments = with_canonical_doc.selectExpr(
            "digest", "leader", "copies - 1 + coalesce(links, 0) AS n_links"
        )
        hot_keys = find_hot_keys(duplicate_sets, ["digest"], weight="copies")
        return materialize_scope_result(
            salted_join(
                summaries, assignments, ["digest"], "left", hot_keys
            ).selectExpr(
                "doc_id",
                "doc_key",
                "size AS n_shingles",
                "coalesce(leader.doc_id, doc_id) AS component_id",
                "coalesce(n_links, 0) AS n_links",
                "leader IS NULL OR leader.doc_key = doc_key AS is_first",
            )
        )


def deduplicate(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Keep one row per component, the one with the smallest id, preserving all columns."""
    duplicates = near_duplicates(docs, similarity).filter("n_links > 0")
    duplicate_keys = (
        duplicates.filter("is_first").groupBy("doc_key").count().filter("count > 1")
    )
    duplicate_keys = materialize(duplicate_keys.select("doc_key"))
    unique_docs = drop_documents(
        docs, duplicates.filter("NOT is_first").select("doc_key").union(duplicate_keys)
    )
    return (
        unique_docs
        if duplicate_keys.isEmpty()
        else unique_docs.unionByName(select_documents(docs, duplicate_keys))
    )


def _find_candidate_sets(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row summaries, the distinct sets, and the candidate sets that may have a match."""
    summaries = docs.select(
        "doc_id", doc_key(), similarity.summary("text").alias("summary")
    )
    row_id = F.monotonically_increasing_id().alias("serial")
    summaries = materialize(summaries.select("doc_id", "doc_key", "summary.*", row_id))
    by_set = summaries.filter("size > 0").groupBy("digest", "size")
    set_id = F.min("serial").alias("set")
    canonical_doc = F.min(
        F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "doc_key")
    )
    distinct_sets = materialize(
        by_set.agg(set_id, F.count("*").alias("copies"), canonical_doc.alias("lowest"))
    )
    duplicate_sets = distinct_sets.filter("copies > 1").select(
        "digest", "set", "copies"
    )
    hot_keys = find_hot_keys(duplicate_sets, ["digest"], weight="copies")
    duplicate_rows = salted_join(
        summaries.select("digest", "serial"), duplicate_sets, ["digest"], hot=hot_keys
    )
    samples = exclude_by_keys(
        summaries, duplicate_rows.filter("serial <> set"), "serial"
    )
    isolated_sets = _find_isolated_sets(
        samples.withColumnRenamed("serial", "set"), similarity
    )
    candidates = distinct_sets.join(isolated_sets, "set", "anti").select(
        "lowest.doc_key", "set", "size", "copies"
    )
    tokens = similarity.tokens("text").alias("tokens")
    token_sets = materialize(
        with_texts(candidates, docs).select("set", "size", "copies", tokens)
    )
    return (
        summaries,
        distinct_sets,
        materialize(filter_shared_tokens(token_sets, similarity)),
    )


def _find_isolated_sets(samples: DataFrame, similarity: Similarity) -> DataFrame:
    """Find sets that share too few sampled tokens to have a match, without pairwise comparison."""
    postings = samples.selectExpr("set", "explode(sample) AS token")
    token_counts = postings.groupBy("token").agg(
        F.min("set").alias("set"), F.count("*").alias("count")
    )
    unique_counts = (
        token_counts.filter("count = 1")
        .groupBy("set")
        .agg(F.count("*").alias("private"))
    )
    max_unique_expr = (
        f"size(sample) - {similarity.least_sampled_overlap('size')} AS allowed"
    )
    return (
        samples.selectExpr("set", max_unique_expr)
        .join(unique_counts, "set")
        .filter("private > allowed")
    )


def _label_linked_sets(candidates: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each linked ``set``, its component ``label`` and ``links`` to other sets' documents.

    Sets with the same size and shared tokens overlap every other set equally, and overlap each
    other in all their shared tokens. Only one representative is needed, so a page crawled with a
    million different timestamps is compared once.
    """
    fingerprint = F.struct(F.xxhash64("size", "tokens"), F.xxhash64("tokens", "size"))
    fingerprinted = candidates.withColumn("pattern", fingerprint)
    equivalence_classes = fingerprinted.groupBy("pattern", "size").agg(
        F.expr("min(set) AS set"),
        F.expr("sum(copies) AS copies"),
        F.expr("first(tokens) tokens"),
    )
    representatives = materialize(equivalence_classes)
    groups = build_groups(representatives, similarity)
    forest = materialize(
        probe_groups(groups, similarity, _spanning_forest, "set", "root", "links")
    )
    edges = (
        forest.filter("set <> root").selectExpr("set AS src", "root AS dst").distinct()
    )
    labels = connected_components(
        Graph(representatives.selectExpr("set AS node"), edges)
    )
    is_similar_within_class = similarity.holds(
        F.size("tokens").cast("bigint"), F.col("size"), F.col("size")
    )
    class_links = (
        representatives.join(labels.selectExpr("node AS set", "first AS label"), "set")
        .join(forest.groupBy("set").agg(F.sum("links").alias("links")), "set", "left")
        .select(
            "pattern",
            "label",
            "links",
            F.when(is_similar_within_class, F.col("copies")).alias("twins"),
        )
    )
    hot_keys = find_hot_keys(representatives, ["pattern"], weight="copies")
    link_count_expr = "coalesce(links, 0) + coalesce(twins - copies, 0) AS links"
    linked_sets = salted_join(
        fingerprinted.drop("tokens"), class_links, ["pattern"], hot=hot_keys
    )
    return linked_sets.selectExpr("set", "label", link_count_expr).filter("links > 0")


def _extract_pairs(opened: GroupOverlap) -> tuple[np.ndarray, ...]:
    rows, columns = np.nonzero(opened.linked)
    endpoints = opened.queries.sets[rows], opened.members.sets[columns]
    combined_sizes = opened.queries.sizes[rows] + opened.members.sizes[columns]
    return (
        np.minimum(*endpoints),
        np.maximum(*endpoints),
        opened.overlap[rows, columns],
        combined_sizes,
    )


def _spanning_forest(opened: GroupOverlap) -> tuple[np.ndarray, ...]:
    """Return each linked set, its local component's lowest set id and its linked document count."""
    queries, members, _, adjacency = opened
    set_ids = roots = np.append(queries.sets, members.sets)
    while True:
        left, right = np.split(roots, [len(queries.sets)])
        left = np.where(adjacency, np.minimum(left[:, None], right), left[:, None]).min(
            axis=1
        )
        right = np.where(adjacency, np.minimum(left[:, None], right), right).min(axis=0)
        if np.array_equal(roots, roots := np.append(left, right)):
            break
    link_counts = np.append(adjacency @ members.copies, queries.copies @ adjacency)
    return (
        set_ids[link_counts > 0],
        roots[link_counts > 0],
        link_counts[link_counts > 0],
    )
