"""Unsupervised page embeddings, similarity search and topic discovery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.functions.literals import typed_literal
from inktrail.functions.titles import strip_namespace_prefix
from inktrail.graph.blocks import BlockedAdjacency
from inktrail.graph.clustering import detect_communities
from inktrail.graph.structure import Edges, Graph
from inktrail.operators.ranking import top_per_group, top_rows
from inktrail.operators.revisions import explode_revisions
from inktrail.operators.selective import filter_by_keys, exclude_by_keys
from inktrail.operators.skew import salted_join, with_group_aggregates
from inktrail.plans.links import link_graph
from inktrail.plans.topic import reachable_page_ids, seed_nodes
from inktrail.scratch import materialize, stage

# Vectors are shuffled as fixed-point integers so that sums don't depend on the order of addition.
# Up to 2 ** 38 values can be summed without overflow.
_FIXED_POINT_SCALE = 1 << 24


def _add_attribute_edges(graph: Graph, attributes: DataFrame) -> Graph:
    """Add an edge from a page to an attribute node for each (``node``, ``attribute``) row."""
    attribute_edges = attributes.selectExpr("node AS src", "xxhash64(attribute) AS dst")
    return Graph(graph.nodes, graph.edges.unionByName(attribute_edges))


def embed_pages(
    pages: DataFrame, links: DataFrame, dimensions: int = 32, num_iterations: int = 4
) -> DataFrame:
    """Return ``p_id`` and a unit-length ``vector``; pages on one subject have a high dot product.

    Pages and accounts are initialised with random vectors. Each iteration replaces a vector with
    the centred, normalised sum of its neighbours' vectors: a truncated power iteration, as in
    Cleora (Rychalska et al., 2021). Neighbours are down-weighted by degree so that hubs and bots
    don't dominate the embeddings.
    """
    editors = explode_revisions(pages, "p_id", "name").filter("name IS NOT NULL")
    graph = _add_attribute_edges(
        link_graph(pages, links), editors.toDF("node", "attribute")
    )
    edges = Edges(graph.undirected().unionByName(graph.loops()))
    dim_cols = [f"x{dim}" for dim in range(dimensions)]
    totals = F.array(*map(F.sum, dim_cols))
    sum_aggs = [F.expr(f"double(sum({x})) AS {x}") for x in dim_cols]
    scaled_exprs = [
        f"int({x} / length * {_FIXED_POINT_SCALE}) AS {x}" for x in dim_cols
    ]
    # Page nodes have a self-loop; account nodes don't.
    node_aggs = F.count("*").alias("degree"), F.expr("any(src = node) AS is_page")

    state = stage(
        edges.rows.withColumnRenamed("dst", "node").groupBy("node").agg(*node_aggs)
    )
    vectors = state.rows.selectExpr("*", *_random_vector_exprs("node", dim_cols))
    means = _means(vectors.agg(totals).first()[0], state.count)
    with BlockedAdjacency(edges, state.count) as adjacency:
        for iteration in range(num_iterations):
            weighted_exprs = (
                f"int(({x} - ({mean})) / sqrt(degree))"
                for x, mean in zip(dim_cols, means)
            )
            payload = F.array(*map(F.expr, weighted_exprs)).alias("sent")
            if iteration:
                messages = adjacency.deliver(vectors.select("node", payload))
            else:
                # Initial vectors depend only on the node id, so recompute rather than shuffle them.
                messages = adjacency.deliver(vectors.select("node", "degree"))
                messages = messages.selectExpr(
                    "*", *_random_vector_exprs("src", dim_cols)
                ).select("*", payload)
            unpack_exprs = (f"sent[{dim}] AS {x}" for dim, x in enumerate(dim_cols))
            messages = messages.selectExpr("block", "src", "targets", *unpack_exprs)
            aggregated = _with_l2_norm(
                adjacency.totals(messages, *node_aggs, *sum_aggs), dim_cols
            )
            previous_state = state
            state = stage(
                aggregated.selectExpr("node", "degree", "is_page", *scaled_exprs),
                totals=totals,
            )
            vectors, means = state.rows, _means(state.figures["totals"], state.count)
            previous_state.discard()
    edges.discard()
    vector_expr = f"array({', '.join(f'float({x} / {_FIXED_POINT_SCALE})' for x in dim_cols)}) AS vector"
    return vectors.filter("is_page").selectExpr("node AS p_id", vector_expr)


def _random_vector_exprs(node_col: str, dim_cols: list[str]) -> list[str]:
    return [f"hash({node_col}, '{x}') DIV 256 AS {x}" for x in dim_cols]


def _means(totals: list[int | None], count: int) -> list[int]:
    return [int(total or 0) // max(count, 1) for total in totals]


def _with_l2_norm(rows: DataFrame, dim_cols: list[str]) -> DataFrame:
    sum_of_squares = " + ".join(f"{x} * {x}" for x in dim_cols)
    return rows.withColumn("length", F.expr(f"greatest(sqrt({sum_of_squares}), 1D)"))


def find_similar_pages(
    vectors: DataFrame, pages: DataFrame, links: DataFrame, topic: str, rows: int = 50
) -> DataFrame:
    """Return the pages outside a topic most similar to its seeds, using ``embed_pages`` vectors.

    ``similarity`` is the mean dot product with the seeds, computed in one pass over the vectors.
    """
    seed_vectors = filter_by_keys(
        vectors, materialize(seed_nodes(pages, topic).toDF("p_id")), "p_id"
    )
    dim_means = (
        seed_vectors.select(F.posexplode("vector"))
        .groupBy("pos")
        .agg(F.round(F.avg("col"), 6))
    )
    centroid = typed_literal(
        [mean for _, mean in sorted(dim_means.collect())], "array<double>"
    )
    products = F.zip_with("vector", centroid, lambda x, y: x * y)
    similarity = F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)
    candidates = exclude_by_keys(
        vectors, reachable_page_ids(pages, links, topic), "p_id"
    )
    scored = candidates.select("p_id", similarity.alias("similarity")).filter(
        "similarity IS NOT NULL"
    )
    nearest = top_rows(scored, [F.desc("similarity"), "p_id"], rows)
    return nearest.join(pages, "p_id").select("rank", "p_id", "p_title", "similarity")


def discover_topics(
    pages: DataFrame, links: DataFrame, num_keywords: int = 5
) -> DataFrame:
    """Return topics and their top keywords, each of which can be passed as is to a topic ranking.

    A topic is a community in the graph that connects pages to their link targets and title words.
    ``topic_id`` is its smallest page id. A keyword must appear in at least two of the topic's
    titles. Its score is that count (``keyword_pages``) times the log of its lift over the whole wiki.
    """
    title = F.lower(strip_namespace_prefix(F.col("p_title"), F.col("p_namespace")))
    words = F.array_distinct(
        F.regexp_extract_all(title, F.lit(r"[\p{L}\p{M}\p{Nd}]+"), 0)
    )
    page_words = materialize(
        pages.select("p_id", F.explode(words)).toDF("node", "attribute")
    )
    page_words = with_group_aggregates(
        page_words, ["attribute"], F.count("*").alias("everywhere")
    )
    page_words = materialize(page_words.filter("everywhere > 1"))

    communities = detect_communities(
        _add_attribute_edges(link_graph(pages, links), page_words)
    )
    by_topic_word = salted_join(page_words, communities, ["node"]).groupBy(
        "first", "size", "attribute", "everywhere"
    )
    scored = by_topic_word.count().selectExpr(
        "first AS topic_id",
        "attribute AS keyword",
        "count AS keyword_pages",
        "size AS topic_pages",
        f"count * ln(count / size / everywhere * {pages.count()}) AS score",
    )
    candidates = scored.filter("keyword_pages > 1 AND score > 0")
    return top_per_group(
        candidates, ["topic_id"], [F.desc("score"), "keyword"], num_keywords
    )
