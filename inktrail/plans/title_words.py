"""Index pages and rank contributors by title word, ignoring case and accents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inktrail.functions.contributors import CONTRIBUTOR_FIELDS, ranking_order
from inktrail.functions.titles import title_words
from inktrail.operators.ranking import top_per_group
from inktrail.operators.skew import salted_join, with_group_aggregates
from inktrail.plans.histories import page_contributor_counts
from inktrail.scratch import materialize, materialize_for_join


def word_index(pages: DataFrame) -> DataFrame:
    """Build an inverted index from title ``word`` to ``p_id``.

    ``occurrences`` is the term frequency in that title and ``pages`` is the document frequency.
    """
    titles = pages.select("p_id", title_words("p_title").alias("words"))
    words = titles.select("*", F.explode(F.array_distinct("words")).alias("word"))
    occurrences = F.size("words") - F.size(F.array_remove("words", F.col("word")))
    postings = words.select(
        "word", "p_id", occurrences.cast("bigint").alias("occurrences")
    )
    return with_group_aggregates(
        materialize(postings), ["word"], F.count("*").alias("pages")
    )


def word_experts(pages: DataFrame, rows: int = 3, min_pages: int = 2) -> DataFrame:
    """Return the top contributors for each word that appears in at least ``min_pages`` titles."""
    words = word_index(pages).filter(F.col("pages") >= min_pages).select("word", "p_id")
    contributions = salted_join(
        materialize_for_join(page_contributor_counts(pages)), words, ["p_id"]
    )
    counts = contributions.groupBy("word", *CONTRIBUTOR_FIELDS).agg(
        F.sum("count").alias("count")
    )
    return top_per_group(counts, ["word"], ranking_order(), rows)
