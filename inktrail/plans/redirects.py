"""Resolve redirects and build a link graph in which links point to the final redirect targets.

Both plans take the output of ``history_xml.parse_page_headers``. Pages are deduplicated by keeping
the first occurrence. If several pages share a title, a redirect resolves to the smallest id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.graph.paths import resolve_pointer_chains
from inktrail.graph.structure import Edges
from inktrail.operators.skew import salted_join
from inktrail.plans.links import link_graph
from inktrail.scratch import with_pushdown_barrier, materialize


def redirect_targets(headers: DataFrame) -> DataFrame:
    """Resolve each redirect (``p_id``) to its final target page.

    ``status`` is ``resolved``, ``broken`` or ``loop``. ``final_id`` and ``hops`` are null unless
    the redirect is resolved.
    """
    return _resolve_redirect_chains(_deduplicate_headers(headers))


def resolve_redirect_edges(headers: DataFrame, links: DataFrame) -> DataFrame:
    """Return the edges (``src_id``, ``dst_id``) between non-redirect pages.

    A link to a redirect resolves to its final target, or is dropped if the redirect is broken or
    loops. ``is_direct`` is true if any of the edge's links uses the target's own title.
    """
    pages = _deduplicate_headers(headers)
    redirects = _resolve_redirect_chains(pages).selectExpr(
        "p_id AS node", "status", "final_id"
    )
    edges = Edges(link_graph(pages, links).edges)
    non_redirect_edges = edges.attach(redirects.select("node"), "src", how="anti")
    resolved_edges = edges.attach(
        redirects, "dst", non_redirect_edges, "left"
    ).selectExpr(
        "src AS src_id",
        "IF(status IS NULL, dst, final_id) AS dst_id",
        "status IS NULL AS direct",
    )
    grouped_edges = resolved_edges.filter("src_id <> dst_id").groupBy(
        "src_id", "dst_id"
    )
    return grouped_edges.agg(F.bool_or("direct").alias("is_direct"))


def _deduplicate_headers(headers: DataFrame) -> DataFrame:
    fields = F.struct("p_title", "p_namespace", "is_redirect", "redirect_title")
    by_page = with_pushdown_barrier(headers).filter("p_id IS NOT NULL").groupBy("p_id")
    first_headers = by_page.agg(F.min_by(fields, "piece_id").alias("head"))
    return materialize(first_headers.select("p_id", "head.*"))


def _resolve_redirect_chains(pages: DataFrame) -> DataFrame:
    title_lookup = pages.groupBy(F.col("p_title").alias("redirect_title")).agg(
        F.min("p_id").alias("target"), F.min_by("is_redirect", "p_id").alias("is_open")
    )
    redirects = pages.filter("is_redirect").selectExpr("p_id AS node", "redirect_title")
    pointers = salted_join(redirects, title_lookup, ["redirect_title"], "left")
    final_targets = resolve_pointer_chains(
        pointers.selectExpr("node", "target", "coalesce(is_open, false) is_open")
    )
    status = "CASE WHEN is_open THEN 'loop' WHEN target IS NULL THEN 'broken' ELSE 'resolved' END"
    return final_targets.withColumn("status", F.expr(status)).selectExpr(
        "node AS p_id",
        "status",
        "IF(status = 'resolved', target, NULL) AS final_id",
        "int(IF(status = 'resolved', hops, NULL)) AS hops",
    )
