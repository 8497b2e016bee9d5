"""Queries on the link graph.

Pass the ``out`` folder of ``resolve_links`` as ``edges`` to read its table instead of raw links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from inktrail.graph import clustering, components, walks
from inktrail.graph.structure import Graph
from inktrail.plans import links, network
from inktrail.queries.defaults import output_folder
from inktrail.sources.data_folder import DataFolder
from inktrail.sources.table import Table


def _load_graph(spark: SparkSession, folder: str, edges: str | None) -> Graph:
    data = DataFolder(spark, folder)
    if edges is None:
        return links.link_graph(data.pages, data.links)
    edges_df = (
        Table(spark, f"{edges}/edges")
        .read()
        .selectExpr("src_id AS src", "dst_id AS dst")
    )
    return Graph(data.pages.selectExpr("p_id AS node").distinct(), edges_df)


def resolve_links(
    spark: SparkSession, folder: str, out: str | None = None
) -> DataFrame:
    """Resolve links to page-to-page edges, write the edge table and read it back."""
    data = DataFolder(spark, folder)
    edges = Table(spark, f"{output_folder(spark, out)}/edges")
    return edges.store(links.edge_table(data.pages, data.links))


def wanted_pages(spark: SparkSession, folder: str) -> DataFrame:
    """List link targets that have no matching page."""
    data = DataFolder(spark, folder)
    return links.wanted_pages(data.pages, data.links)


def page_degrees(
    spark: SparkSession, folder: str, edges: str | None = None
) -> DataFrame:
    """Compute each page's in-degree and out-degree."""
    return network.degrees(_load_graph(spark, folder, edges))


def page_neighbourhood_experts(
    spark: SparkSession, folder: str, rows: int = 3, edges: str | None = None
) -> DataFrame:
    """For each page, return the top contributors across the page and its neighbours."""
    pages = DataFolder(spark, folder).pages
    return network.neighbourhood_experts(_load_graph(spark, folder, edges), pages, rows)


def related_pages_by_cocitation(
    spark: SparkSession, folder: str, rows: int = 5, edges: str | None = None
) -> DataFrame:
    """Return each page's top related pages by co-citation count."""
    return network.cocited_pages(_load_graph(spark, folder, edges), rows)


def link_triangles(
    spark: SparkSession, folder: str, edges: str | None = None
) -> DataFrame:
    """Compute each page's triangle count and local clustering coefficient."""
    return network.clustering(_load_graph(spark, folder, edges))


def page_rank(spark: SparkSession, folder: str, edges: str | None = None) -> DataFrame:
    """Compute the PageRank of each page in the link graph."""
    return walks.page_rank(_load_graph(spark, folder, edges)).toDF("p_id", "score")


def link_components(
    spark: SparkSession, folder: str, edges: str | None = None
) -> DataFrame:
    """Find the weakly connected components of the link graph."""
    components_df = components.connected_components(_load_graph(spark, folder, edges))
    return components_df.toDF("p_id", "component", "component_size")


def link_strong_components(
    spark: SparkSession, folder: str, edges: str | None = None
) -> DataFrame:
    """Find strongly connected components and flag those with no outgoing edges."""
    components_df = components.strong_components(_load_graph(spark, folder, edges))
    return components_df.toDF("p_id", "component", "component_size", "is_closed")


def link_communities(
    spark: SparkSession, folder: str, edges: str | None = None
) -> DataFrame:
    """Detect communities of densely interlinked pages."""
    communities_df = clustering.detect_communities(_load_graph(spark, folder, edges))
    return communities_df.toDF("p_id", "community", "community_size")
