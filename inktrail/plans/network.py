"""Per-page metrics computed from the link graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.functions.contributors import CONTRIBUTOR_FIELDS, contributor_key
from inktrail.graph.clustering import triangles
from inktrail.graph.structure import Edges, Graph
from inktrail.operators.overlap import top_partners_by_overlap
from inktrail.operators.ranking import with_row_number
from inktrail.operators.revisions import explode_revisions
from inktrail.operators.skew import salted_join, join_lookups
from inktrail.operators.top_sums import top_k_sums
from inktrail.scratch import materialize, materialize_for_join, stage

# A page is a hub if replicating its contributor rows to all its neighbours would add more than
# this fraction of the total input size.
HUB_SHARE = 0.25

_MAX_HUBS = 32


def degrees(graph: Graph) -> DataFrame:
    """Compute each page's in-degree and out-degree, and flag orphan and dead-end pages."""
    endpoints = graph.edges.selectExpr(
        "stack(2, dst, 1, 0, src, 0, 1) AS (p_id, incoming, outgoing)"
    )
    return (
        endpoints.union(graph.nodes.selectExpr("node", "0", "0"))
        .groupBy("p_id")
        .agg(
            F.sum("incoming").alias("in_degree"), F.sum("outgoing").alias("out_degree")
        )
        .selectExpr("*", "in_degree = 0 AS is_orphan", "out_degree = 0 AS is_dead_end")
    )


def clustering(graph: Graph) -> DataFrame:
    """Compute each page's neighbour count, triangle count and local clustering coefficient."""
    coefficient = "IF(neighbours < 2, 0D, 2 * triangles / (double(neighbours) * (neighbours - 1)))"
    return (
        triangles(graph)
        .withColumnRenamed("node", "p_id")
        .selectExpr("*", f"{coefficient} clustering")
    )


def cocited_pages(graph: Graph, rows: int = 5, min_shared: int = 2) -> DataFrame:
    """Return each page's most frequently co-cited pages, with their ``cosine`` similarity."""
    edges = Edges(graph.edges)
    citations = edges.rows.selectExpr("dst AS member", "src AS group")
    related = materialize_for_join(top_partners_by_overlap(citations, min_shared, rows))
    in_degrees = {
        key: edges.degrees("dst").toDF(key, f"to_{key}")
        for key in ("member", "partner")
    }
    return join_lookups(related, **in_degrees).selectExpr(
        "member AS p_id",
        "rank",
        "partner AS related_id",
        "shared AS shared_sources",
        "shared / sqrt(double(to_member) * to_partner) AS cosine",
    )


def neighbourhood_experts(graph: Graph, pages: DataFrame, rows: int = 3) -> DataFrame:
    """Return the top contributors across each page and its inbound and outbound neighbours.

    Each page propagates only its top contributors to its neighbours, plus more where they could
    affect the result (see ``top_k_sums``). The few hubs adjacent to nearly all pages are
    pre-aggregated once per observed hub combination and treated as a single neighbour.
    Contributors are encoded as integer ids for the shuffle, assigned in tie-break order.
    """
    adjacency = Edges(graph.undirected().unionByName(graph.loops()))
    revisions = explode_revisions(pages, "p_id", *CONTRIBUTOR_FIELDS)
    contributor_counts = materialize(
        revisions.groupBy("p_id", contributor_key()).count()
    )
    tie_breakers = [
        F.asc_nulls_last(f"contributor.{name}") for name in CONTRIBUTOR_FIELDS
    ]
    contributor_ids = with_row_number(
        contributor_counts.select("contributor").distinct(), tie_breakers, "item"
    )
    counts = salted_join(contributor_counts, contributor_ids, ["contributor"])
    counts = stage(counts.selectExpr("p_id AS dst", "item", "count"))

    fanout_costs = (
        counts.rows.groupBy(F.col("dst").alias("node"))
        .count()
        .join(adjacency.degrees(), "node")
    )
    fanout_costs = fanout_costs.selectExpr("node", "double(count) * degree AS cost")
    hub_candidates = fanout_costs.filter(
        F.col("cost") > HUB_SHARE * (adjacency.count + counts.count)
    )
    hub_ids = [
        row.node for row in hub_candidates.orderBy(F.desc("cost")).take(_MAX_HUBS)
    ]

    is_hub = F.col("dst").isin(hub_ids)
    page_to_list = adjacency.rows.filter(~is_hub).selectExpr(
        "src AS asker", "array(dst) AS list"
    )
    list_counts = counts.rows.filter(~is_hub).selectExpr(
        "array(dst) AS list", "item", "count"
    )
    if hub_ids:
        adjacent_hubs = adjacency.rows.filter(is_hub).groupBy(
            F.col("src").alias("asker")
        )
        adjacent_hubs = materialize(
            adjacent_hubs.agg(F.sort_array(F.collect_list("dst")).alias("list"))
        )
        combinations = (
            adjacent_hubs.select("list").distinct().withColumn("dst", F.explode("list"))
        )
        hub_counts = salted_join(counts.rows.filter(is_hub), combinations, ["dst"])
        hub_counts = materialize(
            hub_counts.groupBy("list", "item").agg(F.sum("count").alias("count"))
        )
        page_to_list = page_to_list.unionByName(adjacent_hubs)
        list_counts = list_counts.unionByName(hub_counts)
    top_contributors = salted_join(
        materialize_for_join(top_k_sums(page_to_list, list_counts, ["item"], rows)),
        contributor_ids,
        ["item"],
    )
    return top_contributors.selectExpr(
        "asker AS p_id", "rank", "contributor.*", "count"
    )
