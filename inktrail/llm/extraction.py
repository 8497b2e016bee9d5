"""Extract the main text of web pages using per-host consensus on the article's container path.

Scoring a page in isolation is unreliable when it has a short article and a long sidebar, but pages
on the same site share templates. Each page is parsed once (``html_blocks``) and votes for the paths
of its top-scoring containers. Votes are aggregated per host, and each page's text is extracted from
the consensus path, excluding nested boilerplate containers whose text repeats across articles.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from inktrail.llm.batches import map_texts, iter_utf8_bytes
from inktrail.llm.html_blocks import outline
from inktrail.operators.skew import salted_join, with_group_aggregates
from inktrail.scratch import with_pushdown_barrier, materialize, stage

_OUTLINE_SCHEMA = """
    blocks array<string>,
    containers array<struct<
        path: string, start: int, size: int, score: double, digest: bigint, context: bigint,
        votes: boolean
    >>
"""
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#]*@)?(?:www\.)?([^/:?#\s]*)"


def extract_main_text(
    pages: DataFrame, min_share: float = 0.1, min_texts: int = 3
) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text``, ``n_chars``, ``path`` and ``by_consensus``.

    Text blocks are joined with newlines, with HTML entities decoded and whitespace collapsed.
    Each page uses the top-voted host path it contains (see ``find_consensus_paths``), falling back
    to its own top-scoring path if none matches or it has no URL. Null, empty or boilerplate-only
    ``html`` yields an empty text. Every input row produces one output row, including duplicates.
    Other columns are ignored.
    """
    host = F.nullif(
        F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit("")
    ).alias("host")
    parsed = pages.select(
        "page_id", "url", host, _parse_outline("html").alias("outline")
    )
    parsed = stage(
        parsed.select("page_id", "url", "host", "outline.*"), codec="zstd"
    ).rows
    host_paths = find_consensus_paths(parsed, min_share, min_texts)
    host_paths = materialize(
        host_paths.join(
            find_boilerplate_paths(parsed, min_share, min_texts), "host", "left"
        )
    )
    consensus_path = F.get(F.array_intersect("paths", "containers.path"), 0)
    path = F.coalesce(consensus_path, F.get("containers.path", 0))
    joined = salted_join(parsed, host_paths, ["host"], "left")
    joined = joined.withColumns(
        {"path": path, "by_consensus": consensus_path.isNotNull()}
    )
    joined = joined.selectExpr(
        "*", "filter(containers, c -> array_contains(stock, c.path)) boxes"
    )
    content_blocks_expr = """transform(filter(containers, c -> c.path = path), c -> filter(
        slice(blocks, c.start + 1, c.size),
        (block, n) -> NOT exists(
            boxes, box -> box.size < c.size AND c.start + n - box.start BETWEEN 0 AND box.size - 1
        )
    ))"""
    text = F.array_join(F.flatten(F.expr(content_blocks_expr)), "\n")
    # Stop Spark inlining ``path`` and ``boxes`` into the lambdas and recomputing them per element.
    extracted = with_pushdown_barrier(joined).withColumn("text", text)
    n_chars = F.length("text").cast("bigint").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "path", "by_consensus")


def find_consensus_paths(
    parsed: DataFrame, min_share: float, min_texts: int
) -> DataFrame:
    """Return the consensus ``paths`` per ``host``, sorted by descending votes and then by name.

    A page casts a score-weighted vote for each container that doesn't overlap a higher-ranked
    voting container. Votes are deduplicated by path and text, so a long notice or a heavily
    duplicated page can't outweigh articles. A path needs ``min_texts`` distinct texts and
    ``min_share`` of the host's votes, which allows multiple templates while bounding the list size.
    """
    voting_expr = "inline(filter(containers, c -> c.votes))"
    voting_containers = parsed.where("host IS NOT NULL").selectExpr("host", voting_expr)
    # Use integer weights so the sum is deterministic regardless of aggregation order.
    weight = F.round(F.max("score") * 1_000_000).cast("bigint").alias("weight")
    text_weights = voting_containers.groupBy("host", "path", "digest").agg(weight)
    votes = text_weights.groupBy("host", "path").agg(
        F.expr("sum(weight) votes"), F.expr("count(*) texts")
    )
    votes = materialize(votes.where(F.col("texts") >= min_texts))
    votes_with_totals = with_group_aggregates(
        votes, ["host"], F.sum("votes").alias("all_votes")
    )
    ranked_paths = F.sort_array(F.collect_list(F.struct(-F.col("votes"), "path")))[
        "path"
    ]
    consensus_paths = votes_with_totals.where(
        F.col("votes") >= min_share * F.col("all_votes")
    ).where("votes > 0")
    return consensus_paths.groupBy("host").agg(ranked_paths.alias("paths"))


def find_boilerplate_paths(
    parsed: DataFrame, min_share: float, min_texts: int
) -> DataFrame:
    """Return boilerplate (``stock``) paths per ``host``: minor containers with recurring text.

    A path must appear in at least ``min_texts`` distinct contexts per distinct text. Its context
    count must also reach ``min_share`` of the host's maximum, which bounds the list size.
    """
    containers = parsed.selectExpr("host", "inline(containers)").dropna(
        subset=["host", "context"]
    )
    path_stats = containers.groupBy("host", "path").agg(
        F.count_distinct("context").alias("contexts"),
        F.count_distinct("digest").alias("texts"),
    )
    candidates = materialize(
        path_stats.where(F.col("contexts") >= min_texts * F.col("texts"))
    )
    candidates_with_max = with_group_aggregates(
        candidates, ["host"], F.max("contexts").alias("most")
    )
    frequent_paths = candidates_with_max.where(
        F.col("contexts") >= min_share * F.col("most")
    )
    return frequent_paths.groupBy("host").agg(F.collect_list("path").alias("stock"))


def _parse_outline(html_col: str) -> Column:
    arrow_type = to_arrow_type(StructType.fromDDL(_OUTLINE_SCHEMA))

    def parse_batch(pages: pa.Array) -> pa.Array:
        texts = (page.decode(errors="replace") for page in iter_utf8_bytes(pages))
        return pa.array(list(map(outline, texts)), arrow_type)

    return map_texts(html_col, parse_batch, _OUTLINE_SCHEMA)
