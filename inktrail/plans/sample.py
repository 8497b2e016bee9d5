"""Deterministic page-level sampling for trial runs of jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.operators.skew import salted_join

_STEPS = 1_000_000


def sample_pages(
    pages: DataFrame, links: DataFrame, fraction: float = 0.1, seed: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Sample pages with probability ``fraction`` and return them with all their outgoing links.

    Sampling uses a hash of the page id, so it is independent of row order. Links are pre-filtered
    with the same predicate before they are joined to the pages.
    """

    def sample_by_hash(df: DataFrame, id_col: str) -> DataFrame:
        bucket = F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(_STEPS))
        return df.filter(bucket < fraction * _STEPS)

    sampled_pages = sample_by_hash(pages, "p_id")
    source_ids = sampled_pages.selectExpr("p_id AS pl_from")
    return sampled_pages, salted_join(
        sample_by_hash(links, "pl_from"), source_ids, ["pl_from"], "semi"
    )
