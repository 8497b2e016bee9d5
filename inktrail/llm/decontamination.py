"""Detect benchmark contamination in a corpus, even when numbers, names and units are substituted.

Items and documents are normalised to templates (``templates``). Each document's token windows are
pre-filtered with a bounded-size Bloom filter and hash-joined to the item windows, so only hits are
shuffled, regardless of benchmark size. Hits at the same offset form an alignment, whose slot
bindings must be consistent: a value repeated in the item must also repeat in the document, and
distinct names must remain distinct.

Text shared by many templates, such as a passage with many questions, is looked up once per template
family. Only detected leaks are then expanded to the family's members.

Only DataFrame functions are used.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.llm import templates
from inktrail.llm.documents import doc_key, drop_documents
from inktrail.llm.templates import NAME, NUMBER, UNIT, is_placeholder
from inktrail.operators.selective import apply_bloom_filter
from inktrail.operators.skew import salted_join, with_group_aggregates
from inktrail.scratch import (
    StagedResult,
    with_pushdown_barrier,
    materialize,
    materialize_scope_result,
    scratch_scope,
    stage,
)

_Tokeniser = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for leak detection. Lengths are in tokens: words, numbers and names."""

    window: int = 8
    # Items shorter than a window must match in full. Items with fewer tokens than this are matched
    # literally if they have this many words or ``min_item_chars`` characters, and skipped if not.
    min_item_tokens: int = 4
    # An item has leaked if one alignment reaches ``min_tokens`` or all combined ``min_coverage``.
    min_tokens: int = 13
    min_coverage: float = 0.6
    # Windows with substitutions count if this fraction of both names and amounts is conflict-free.
    min_consistency: float = 0.75
    # Text in more templates than this is shared. An item's most frequent shared text is boilerplate
    # (e.g. an instruction) as long as it is below ``min_coverage`` of the item and shorter than
    # ``min_passage_tokens``. Boilerplate counts towards coverage, but not towards ``min_tokens``.
    max_templates: int = 16
    min_passage_tokens: int = 50
    # In scripts written without spaces, each letter counts as four characters.
    min_item_chars: int = 32


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Indexed ``windows`` of templates and families, with ``members`` mapping them to items."""

    windows: StagedResult
    members: DataFrame


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per document (``doc_id``, ``doc_key``) and ``item_id`` leaked into it.

    ``matched_tokens`` is the number of item tokens found. ``coverage`` is the matched fraction of
    the whole item or of its template-specific text, whichever is higher. ``reparameterised`` is
    true if some slot values differ. Matching ignores case and punctuation. Items that differ only
    in their values share a template and are reported under the smallest id. Null and empty texts
    never match, duplicate rows are reported once, and other columns of both tables are ignored.
    """
    with scratch_scope():
        texts = docs.select("doc_id", doc_key(), "text")
        items = _filter_searchable_items(benchmark, rules)
        leaks = _search_documents(
            texts, items.rows.filter("NOT literal"), templates.canonicalise, rules
        )
        if items.figures["literal"]:
            literal_rules = replace(
                rules, min_item_tokens=1, min_tokens=sys.maxsize, min_coverage=1.0
            )
            literal_leaks = _search_documents(
                texts, items.rows.filter("literal"), templates.spell_out, literal_rules
            )
            leaks = leaks.unionByName(literal_leaks)
        return materialize_scope_result(_best_match_per_item(leaks))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return a ``contaminated`` flag, ``n_items`` and the longest leak for each row of ``docs``.

    Ties on leak length are broken by the greatest ``item_id``. See ``find_leaks``.
    """
    longest_leak = F.max(
        F.struct("matched_tokens", "item_id", "coverage", "reparameterised")
    )
    leaks = find_leaks(docs, benchmark, rules).groupBy("doc_key")
    leaks = materialize(
        leaks.agg(F.count("*").alias("n_items"), longest_leak.alias("leak"))
    )
    return salted_join(
        docs.select("doc_id", doc_key()), leaks, ["doc_key"], "left"
    ).selectExpr(
        "doc_id",
        "leak IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "leak.*",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows of ``docs`` reported by ``find_leaks``, preserving all columns."""
    return drop_documents(docs, find_leaks(docs, benchmark, rules))


def _filter_searchable_items(benchmark: DataFrame, rules: LeakRules) -> StagedResult:
    """Drop items that are too short, and flag those with few tokens for ``literal`` matching."""
    items = templates.canonicalise(
        benchmark.selectExpr("item_id", "text", "text AS given")
    )
    joined_tokens = F.array_join("tokens", "")
    char_count = F.length(joined_tokens) + 3 * F.regexp_count(
        joined_tokens, F.lit(templates.UNSPACED_LETTER_PATTERN)
    )
    word_count = F.regexp_count(F.array_join("tokens", " "), F.lit("[^ ]+"))
    is_searchable = (word_count >= rules.min_item_tokens) | (
        char_count >= rules.min_item_chars
    )
    is_literal = (F.size("tokens") < rules.min_item_tokens).alias("literal")
    searchable_items = (
        with_pushdown_barrier(items)
        .filter(is_searchable)
        .withColumnRenamed("given", "text")
    )
    return stage(
        searchable_items.select("item_id", "text", is_literal),
        literal=F.count_if("literal"),
    )


def _search_documents(
    docs: DataFrame, items: DataFrame, tokenise: _Tokeniser, rules: LeakRules
) -> DataFrame:
    index = _build_index(_item_windows(items, tokenise, rules), rules)
    widths = index.windows.figures["widths"] or [rules.window]
    windows = templates.with_windows(tokenise(docs), widths)
    candidates = apply_bloom_filter(windows, index.windows, ["digest"]).select(
        "doc_id",
        "doc_key",
        "digest",
        F.col("position").alias("doc_position"),
        templates.slice_window("tokens").alias("found"),
    )
    candidates = materialize(candidates)
    hits = salted_join(candidates, index.windows.rows.filter("leads"), ["digest"])
    if index.windows.figures["following"]:
        hits = materialize(hits)
        matched_pairs = materialize(hits.select("doc_key", "template").distinct())
        secondary_windows = salted_join(
            matched_pairs, index.windows.rows.filter("NOT leads"), ["template"]
        )
        hits = hits.unionByName(
            secondary_windows.join(candidates, ["doc_key", "digest"])
        )
    return _filter_leaks(_compute_alignments(hits, rules), index.members, rules)


def _build_index(windows: DataFrame, rules: LeakRules) -> _BenchmarkIndex:
    """Index each template, plus each family of templates with identical shared windows.

    A leak must contain a template-specific window or a non-boilerplate family window. Only these
    (``leads``) are used for the initial lookup; the remaining windows are joined only for templates
    and families that already have a hit.
    """
    windows = _classify_windows(windows, rules)
    shared_expr = "IF(own, NULL, struct(position, xxhash64(digest, slots, tokens, stock) AS content))"
    signature_expr = "transform(shared, each -> struct(each.position - shared[0].position, each.content))"
    items = windows.groupBy("template", "length").agg(
        F.min("item_id").alias("item_id"),
        F.size(_union_arrays(F.expr("IF(cased AND own, covered, NULL)"))).alias(
            "own_length"
        ),
        F.sort_array(F.collect_list(F.expr(shared_expr))).alias("shared"),
        F.expr("bool_or(NOT own AND NOT stock) AS has_passage"),
    )
    family_expr = f"IF(has_passage, xxhash64({signature_expr}), NULL) AS family"
    items = materialize(
        items.selectExpr("template", "item_id", "length", "own_length", family_expr)
    )
    family_items = items.filter("family IS NOT NULL")
    shortest_templates = family_items.groupBy("family").agg(
        F.min_by("template", F.struct("length", "template")).alias("template")
    )
    windows = windows.join(items.select("template", "own_length"), "template")
    family_windows = windows.filter("NOT own").join(shortest_templates, "template")
    family_windows = family_windows.withColumns(
        {"template": F.col("family"), "leads": ~F.col("stock")}
    )
    indexed = windows.withColumn("leads", F.col("own")).unionByName(
        family_windows.drop("family")
    )
    staged = stage(
        indexed.drop("item_id", "cased"),
        widths=F.sort_array(F.collect_set(F.size("slots"))),
        following=F.count_if(~F.col("leads")),
    )
    members = items.unionByName(family_items.withColumn("template", F.col("family")))
    return _BenchmarkIndex(staged, members.drop("family"))


def _classify_windows(windows: DataFrame, rules: LeakRules) -> DataFrame:
    """Add the template ``length`` and the ``own`` and ``stock`` flags to each window.

    ``own`` marks template-specific windows and ``stock`` marks boilerplate. If all windows of a
    template are shared, the least frequent ones are treated as template-specific.
    """
    template_count = F.count_distinct("template").alias("sharing")
    windows = materialize(with_group_aggregates(windows, ["digest"], template_count))
    windows = windows.selectExpr(
        "*", "sequence(position, position + size(slots) - 1) AS covered"
    )
    positions = windows.filter("cased").selectExpr(
        "template", "sharing", "explode(covered) AS place"
    )
    positions = positions.groupBy("template", "place").agg(
        F.min("sharing").alias("least"), F.max("sharing").alias("most")
    )
    template_stats = positions.groupBy("template").agg(
        F.count("*").alias("length"),
        F.greatest(F.min("least"), F.lit(rules.max_templates)).alias("rarest"),
        F.sort_array(F.collect_list("most"), asc=False).alias("commonest"),
    )
    min_passage_length = F.ceil(F.col("length") * min(rules.min_coverage, 1))
    min_passage_length = F.least(
        min_passage_length, F.lit(rules.min_passage_tokens)
    ).cast("int")
    passage_frequency = F.greatest(
        F.get("commonest", min_passage_length - 1), "rarest"
    ).alias("passage")
    thresholds = template_stats.select(
        "template", "length", "rarest", passage_frequency
    )
    classified = windows.join(thresholds, "template").selectExpr(
        "*", "first.*", "sharing <= rarest AS own", "sharing > passage AS stock"
    )
    return materialize(classified.drop("first", "sharing", "rarest", "passage"))


def _item_windows(
    benchmark: DataFrame, tokenise: _Tokeniser, rules: LeakRules
) -> DataFrame:
    """Return each template's windows, with the ``first`` item that contains them.

    Names are detected by capitalisation. To also match lowercased copies, windows containing a name
    are emitted a second time in lowercase, with ``cased`` set to false.
    """

    def tokenise_items(items: DataFrame, cased: bool) -> DataFrame:
        return tokenise(items).select("*", _slots(), F.lit(cased).alias("cased"))

    items = tokenise_items(
        benchmark.selectExpr("item_id", "text", "lower(text) AS lowered"), True
    )
    items = items.withColumn("template", F.xxhash64("codes", "slots"))
    lowercased = tokenise_items(
        items.selectExpr("item_id", "template", "lowered AS text"), False
    )
    items = items.drop("lowered").unionByName(lowercased)
    windows = materialize(
        templates.with_windows(items, range(rules.min_item_tokens, rules.window + 1))
        .filter(F.col("width") == F.least(F.size("codes"), F.lit(rules.window)))
        .withColumns(
            {name: templates.slice_window(name) for name in ("slots", "tokens")}
        )
        .groupBy("digest", "template", "position", "slots")
        .agg(
            F.min(F.struct("item_id", "tokens")).alias("first"),
            F.max("cased").alias("cased"),
        )
    )
    flagged_windows = with_group_aggregates(
        windows, ["digest", "template"], F.max("cased").alias("best")
    )
    return materialize(flagged_windows.filter("cased = best"))


def _slots() -> Column:
    """Return each token's slot id: 0 if fixed, else an index of its value (negative for names)."""
    names, amounts = (
        F.expr(
            f"array_distinct(filter(tokens, (token, place) -> codes[place] IN ({codes})))"
        )
        for codes in (NAME, f"{NUMBER}, {UNIT}")
    )

    def assign_slot_ids(values: Column) -> Column:
        def get_slot_id(code: Column, token: Column) -> Column:
            name_slot = F.when(code == NAME, -F.array_position(values[0], token))
            return name_slot.when(
                is_placeholder(code), F.array_position(values[1], token)
            ).otherwise(0)

        return F.zip_with("codes", "tokens", get_slot_id)

    # Wrap the distinct values in a one-element array so they are computed once, not per token.
    return F.transform(F.array(F.array(names, amounts)), assign_slot_ids)[0].alias(
        "slots"
    )


def _union_arrays(arrays: Column | str) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _compute_alignments(hits: DataFrame, rules: LeakRules) -> DataFrame:
    """Compute the item tokens ``covered`` by each alignment, bounded in size by the item."""
    bindings = F.expr("filter(arrays_zip(slots, found), binding -> binding.slots <> 0)")
    offset = (F.col("doc_position") - F.col("position")).alias("offset")
    alignments = hits.groupBy(
        "doc_id", "doc_key", "template", "length", "own_length", offset
    ).agg(
        _union_arrays("covered").alias("covered"),
        _union_arrays(F.expr("IF(own, covered, NULL)")).alias("own"),
        _union_arrays(F.expr("IF(stock, NULL, covered)")).alias("telling"),
        _union_arrays(
            F.when(F.col("found") == F.col("tokens"), F.col("covered"))
        ).alias("verbatim"),
        _union_arrays(bindings).alias("bindings"),
    )
    names, amounts = (
        F.expr(f"filter(bindings, each -> each.slots {op} 0)") for op in "<>"
    )

    def count_duplicates(values: Column) -> Column:
        return F.size(values) - F.size(F.array_distinct(values))

    tolerance = 1 - rules.min_consistency
    is_consistent = (
        count_duplicates(amounts["slots"]) <= tolerance * F.size(amounts)
    ) & (
        count_duplicates(names["slots"]) + count_duplicates(names["found"])
        <= tolerance * F.size(names)
    )
    covered = F.when(is_consistent, F.col("covered")).otherwise(F.col("verbatim"))
    return alignments.withColumn("covered", covered)


def _filter_leaks(
    alignments: DataFrame, members: DataFrame, rules: LeakRules
) -> DataFrame:
    matches = alignments.groupBy(
        "doc_id", "doc_key", "template", "length", "own_length"
    ).agg(
        F.size(_union_arrays("covered")).alias("matched_tokens"),
        F.size(_union_arrays("verbatim")).alias("verbatim_tokens"),
        F.size(_union_arrays(F.array_intersect("covered", "own"))).alias("own_tokens"),
        F.max(F.size(F.array_intersect("covered", "telling"))).alias("longest"),
    )
    coverage = F.expr(
        "least(greatest(matched_tokens / length, own_tokens / own_length), 1D)"
    )
    is_leak = (F.col("longest") >= rules.min_tokens) | (coverage >= rules.min_coverage)
    # Filter before the join: if a family's shortest member has not leaked, no other member has.
    leaks = materialize(matches.filter(is_leak).drop("length", "own_length"))
    matches = salted_join(leaks, members, ["template"]).withColumn("coverage", coverage)
    return matches.filter(is_leak)


def _best_match_per_item(leaks: DataFrame) -> DataFrame:
    best_match = F.max(F.struct("coverage", "matched_tokens", "verbatim_tokens")).alias(
        "best"
    )
    return (
        leaks.groupBy("doc_id", "doc_key", "item_id")
        .agg(best_match)
        .selectExpr(
            "doc_id",
            "doc_key",
            "item_id",
            "best.matched_tokens",
            "best.coverage",
            "best.verbatim_tokens < best.matched_tokens AS reparameterised",
        )
    )
