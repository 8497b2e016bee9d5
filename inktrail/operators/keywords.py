"""Match a list of keywords against texts in one pass, without a cross join.

Matches are encoded as bitmasks: ``block`` identifies a group of 64 keywords, and ``mask`` has one
bit per keyword. A row that matches many keywords therefore stays a single row through downstream
joins and aggregations, and is only exploded per topic after aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.functions.literals import create_literal_df, sql_string_literal
from inktrail.functions.titles import like_pattern
from inktrail.operators.ranking import with_row_number
from inktrail.operators.skew import salted_join

MARK = ("block", "mask")

# Up to this many keywords are inlined in the query plan; a longer list is joined instead.
MAX_INLINE_KEYWORDS = 256

_BLOCK_SIZE = 64
_GRAM_LENGTH = 4

# A keyword's longest literal substring (its anchor), and its LIKE pattern if it has wildcards.
_Predicate = tuple[str, str | None]


class KeywordMatcher:
    """Match texts against a list of topic keywords.

    ``topics`` has a ``keyword`` and the columns that identify a topic. Matching is case-insensitive
    and null keywords match nothing. Where ``wildcards`` is true, ``%`` in a keyword matches any
    sequence of characters and ``_`` matches a single character.
    """

    def __init__(self, topics: DataFrame, wildcards: Column | bool = False):
        predicates = _build_predicates(topics, F.lit(wildcards))
        self._topic_columns = [name for name in topics.columns if name != "keyword"]
        self._inline: dict[_Predicate, int] | None = None
        head_rows = [row.asDict() for row in predicates.take(MAX_INLINE_KEYWORDS + 1)]
        if len(head_rows) > MAX_INLINE_KEYWORDS:
            self._slots = with_row_number(predicates, predicates.columns, "_slot")
        else:
            self._inline = {}
            for topic in head_rows:
                predicate = topic["_anchor"], topic["_pattern"]
                topic["_slot"] = self._inline.setdefault(predicate, len(self._inline))
            schema = f"{predicates.schema.toDDL()}, _slot bigint"
            self._slots = create_literal_df(topics.sparkSession, head_rows, schema)

    def mark(self, rows: DataFrame, text: Column | str) -> DataFrame:
        """Return the rows whose ``text`` contains a keyword, adding ``block`` and ``mask``.

        A row may appear more than once, but each of its matches is set in exactly one mask.
        """
        lowered = rows.withColumn("_text", F.lower(text))
        marked = (
            self._mark_by_join(lowered)
            if self._inline is None
            else self._mark_inline(lowered)
        )
        return marked.select(*rows.columns, *MARK)

    def by_topic(self, marked: DataFrame) -> DataFrame:
        """Explode to one row per matched topic, whose columns replace ``block`` and ``mask``."""
        bits = marked.withColumn(
            "_bit", F.expr(f"explode(sequence(0, {_BLOCK_SIZE - 1}))")
        )
        slots = bits.filter("bit_get(mask, _bit) = 1")
        slots = slots.withColumn("_slot", F.expr(f"block * {_BLOCK_SIZE} + _bit"))
        other_columns = [name for name in marked.columns if name not in MARK]
        return slots.join(self._slots, "_slot").select(
            *self._topic_columns, *other_columns
        )

    def _mark_inline(self, rows: DataFrame) -> DataFrame:
        masks = ", ".join(map(_bitmask_sql, batched(self._inline, _BLOCK_SIZE))) or "0L"
        marked = rows.selectExpr("*", f"posexplode(array({masks})) AS (block, mask)")
        return marked.filter("mask <> 0")

    def _mark_by_join(self, rows: DataFrame) -> DataFrame:
        """Join on the leading n-gram of each keyword's anchor, then verify the full keyword."""
        keywords = self._slots.withColumn(
            "_gram", F.left("_anchor", F.lit(_GRAM_LENGTH))
        )
        lengths = [
            row[0] for row in keywords.select(F.length("_gram")).distinct().collect()
        ]
        ngrams = F.array_distinct(F.concat(*map(_extract_ngrams, lengths)))
        candidates = salted_join(
            rows.withColumn("_gram", F.explode(ngrams)), keywords, ["_gram"]
        )
        condition = (
            "contains(_text, _anchor) AND (_pattern IS NULL OR _text LIKE _pattern)"
        )
        return candidates.filter(condition).selectExpr(
            "*",
            f"_slot DIV {_BLOCK_SIZE} AS block",
            f"1L << int(_slot % {_BLOCK_SIZE}) AS mask",
        )


def _build_predicates(topics: DataFrame, wildcards: Column) -> DataFrame:
    """Replace each topic's ``keyword`` with ``_anchor`` and ``_pattern`` columns."""
    keyword = F.lower("keyword")
    literals = F.when(wildcards, F.split(keyword, "[%_]")).otherwise(F.array(keyword))
    by_length = F.transform(
        literals, lambda part: F.struct(F.length(part), part.alias("text"))
    )
    predicate_columns = {
        "_anchor": F.array_max(by_length)["text"],
        "_pattern": F.when(F.size(literals) > 1, like_pattern(keyword)),
    }
    return (
        topics.filter("keyword IS NOT NULL")
        .withColumns(predicate_columns)
        .drop("keyword")
    )


def _bitmask_sql(tests: Sequence[_Predicate]) -> str:
    """Build the SQL for one block's mask. The cheap anchor check skips LIKE for most texts."""
    bits = []
    for bit, (anchor, pattern) in enumerate(tests):
        condition = f"contains(_text, {sql_string_literal(anchor)})"
        if pattern is not None:
            condition += f" AND _text LIKE {sql_string_literal(pattern)}"
        bits.append(f"(bigint({condition}) << {bit})")
    return " | ".join(bits)


def _extract_ngrams(length: int) -> Column:
    return F.regexp_extract_all("_text", F.lit(f"(?s)(?=(.{{{length}}}))"), 1)
