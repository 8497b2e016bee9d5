"""Detect license names and notices by diagonal voting, as in FASTA (Pearson and Lipman, 1988).

Each document's word n-grams are joined by hash to their positions in the templates. A hit votes
for its diagonal, the document position where the template would start. Insertions and deletions
shift later hits to nearby diagonals, so votes are summed in a band around each peak. Hits are
compared word for word, so a name with all its votes needs no further verification. Only documents
with a candidate notice are re-read, to compute the edit distance between span and template.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inktrail.functions.literals import typed_literal, create_literal_df
from inktrail.llm.documents import doc_key, with_texts
from inktrail.llm.license_texts import TEMPLATES, LicenseTemplate
from inktrail.operators.skew import salted_join
from inktrail.scratch import (
    with_pushdown_barrier,
    materialize,
    materialize_scope_result,
    scratch_scope,
    stage,
)

# Window widths in words. Names are short, so they are matched on bigrams.
NOTICE_WINDOW, NAME_WINDOW = 4, 2
# The templates are broadcast, so their total word count is capped.
MAX_TEMPLATE_WORDS = 1_000_000

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# The band radius as a fraction of a notice's length, and the fraction of its windows that must
# vote within a band for the candidate to be worth verifying.
_DRIFT, _MIN_VOTES = 0.25, 0.15
_SPAN_COLUMNS = (
    "doc_id",
    "doc_key",
    "template",
    "label",
    "first_word",
    "length",
    "similarity",
)


class LicenseScan(NamedTuple):
    """The scanned ``documents`` (``doc_id``, ``doc_key``, ``n_words``) and their matched ``spans``.

    Each span has the document's ``doc_id`` and ``doc_key``, the ``template`` index and ``label``,
    a zero-based ``first_word``, a ``length`` in words, and its ``similarity`` to the template.
    """

    documents: DataFrame
    spans: DataFrame

    def per_document(self, *agg_exprs: Column) -> DataFrame:
        """Left-join ``documents`` to their span aggregates, which are null without any spans."""
        aggregated = materialize(self.spans.groupBy("doc_key").agg(*agg_exprs))
        return salted_join(self.documents, aggregated, ["doc_key"], "left").drop(
            "doc_key"
        )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_similarity: float = 0.6,
) -> LicenseScan:
    """Match the templates against the full ``text`` of every row. Other columns are ignored.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. Every
    occurrence of an exact template yields a span, including overlapping ones. A notice must reach
    ``min_similarity``, where similarity is ``1 - word edit distance / longer length``. Among
    overlapping notices the most similar is kept, with ties broken by template order. A null text
    has no words. Duplicate rows each appear in ``documents`` and share their spans.
    """
    records = [
        {"template": n, **template._asdict()} for n, template in enumerate(templates)
    ]
    schema = "template int, label string, text string, exact boolean"
    width = F.least(
        F.when(F.col("exact"), NAME_WINDOW).otherwise(NOTICE_WINDOW), F.size("words")
    )
    table = create_literal_df(docs.sparkSession, records, schema).withColumn(
        "words", _tokenize()
    )
    with scratch_scope():
        table = stage(
            table.drop("text").filter("size(words) > 0").withColumn("width", width),
            words=F.sum(F.size("words")),
            widths=F.sort_array(F.collect_set("width")),
        )
        if not 0 < (table.figures["words"] or 0) <= MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"the templates must have 1 to {MAX_TEMPLATE_WORDS} words in all"
            )
        hits = materialize(_match_windows(docs, table.rows, table.figures["widths"]))
        candidates = materialize(
            _find_candidate_spans(hits.filter("template IS NOT NULL"), table.rows)
        )
        spans = (
            candidates.filter("exact")
            .withColumn("similarity", F.lit(1.0))
            .select(*_SPAN_COLUMNS)
        )
        if not (notices := candidates.filter("NOT exact")).isEmpty():
            verified = _verify_spans(notices, docs, table.rows, min_similarity)
            spans = spans.union(
                _deduplicate_overlapping_spans(verified).select(*_SPAN_COLUMNS)
            )
        documents = hits.filter("position = -1").select("doc_id", "doc_key", "n_words")
        return LicenseScan(
            materialize_scope_result(documents), materialize_scope_result(spans)
        )


def _tokenize() -> Column:
    lowercased = F.translate(
        F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def _gram(widths: Sequence[int]) -> Column:
    """Hash the ``width`` words starting at ``position``, or return null if out of bounds."""
    words = [
        F.get("words", F.col("position") + offset) for offset in range(max(widths))
    ]
    hashes = (
        F.when(F.col("width") == n, F.xxhash64("width", *words[:n])) for n in widths
    )
    return F.when(
        F.expr("position BETWEEN 0 AND size(words) - width"), F.coalesce(*hashes)
    )


def _match_windows(
    docs: DataFrame, templates: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return windows that match a template, plus a sentinel row per document at position -1."""
    positions = F.expr("explode(sequence(-1, size(words) - 1))")
    window_words = F.expr("slice(words, greatest(position, 0) + 1, width)")
    exploded = templates.withColumn("position", positions)
    index = exploded.select(_gram(widths), window_words, "template", "position")
    index = index.toDF("wanted", "spelling", "template", "offset")
    windows = (
        docs.select("doc_id", doc_key(), _tokenize().alias("words"))
        .withColumn("position", positions)
        .withColumn("width", F.explode(typed_literal(widths, "array<int>")))
        .withColumn("gram", _gram(widths))
    )
    is_hit = F.when(F.col("template").isNotNull(), window_words == F.col("spelling"))
    return (
        windows.join(F.broadcast(index), F.col("gram") == F.col("wanted"), "left")
        .filter(is_hit.otherwise(F.expr(f"position = -1 AND width = {widths[0]}")))
        .withColumn("n_words", F.size("words").cast("bigint"))
        .select(
            "doc_id", "doc_key", "n_words", "position", "width", "template", "offset"
        )
    )


def _find_candidate_spans(hits: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the word span covered by each peak diagonal's band, if the band has enough votes."""
    diagonal = (F.col("position") - F.col("offset")).alias("diagonal")
    diagonals = hits.groupBy("doc_id", "doc_key", "template", diagonal).agg(
        F.size(F.collect_set("offset")).alias("votes"),
        F.min("position").alias("start"),
        F.max(F.col("position") + F.col("width")).alias("end"),
    )
    thresholds = templates.selectExpr(
        "template",
        "label",
        "exact",
        f"IF(exact, 0, floor({_DRIFT} * size(words))) + 0.5D AS reach",
        f"IF(exact, 1, {_MIN_VOTES}) * (size(words) - width + 1) AS needed",
    )
    band_window = Window.partitionBy("doc_key", "template").orderBy(
        F.col("diagonal") / F.col("reach")
    )
    band_window = band_window.rangeBetween(-1, 1)
    rank_key = F.struct("votes", (-F.col("diagonal")).alias("earliness"))
    merged = diagonals.join(F.broadcast(thresholds), "template").select(
        *("doc_id", "doc_key", "template", "label", "exact"),
        F.min("start").over(band_window).cast("bigint").alias("first_word"),
        (F.max("end").over(band_window) - F.min("start").over(band_window)).alias(
            "length"
        ),
        (rank_key == F.max(rank_key).over(band_window)).alias("is_peak"),
        (F.sum("votes").over(band_window) >= F.col("needed")).alias("is_supported"),
    )
    return merged.filter("is_peak AND is_supported")


def _verify_spans(
    candidates: DataFrame, docs: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    span_list = F.collect_list(F.struct("template", "first_word", "length")).alias(
        "claims"
    )
    candidate_docs = with_texts(
        candidates.groupBy("doc_id", "doc_key").agg(span_list), docs
    )
    spans = (
        candidate_docs.select(
            "doc_id", "doc_key", "claims", _tokenize().alias("all_words")
        )
        .select("*", F.inline("claims"))
        .withColumn("found", F.expr("slice(all_words, first_word + 1, length)"))
        .join(F.broadcast(templates), "template")
    )
    distance = F.levenshtein(
        _encode_words_as_chars("found"), _encode_words_as_chars("words")
    )
    similarity = 1 - distance / F.greatest(F.size("found"), F.size("words"))
    similarity = F.when(F.col("found") == F.col("words"), 1.0).otherwise(similarity)
    scored = with_pushdown_barrier(
        spans.withColumn("similarity", similarity).select(*_SPAN_COLUMNS)
    )
    return scored.filter(F.col("similarity") >= min_similarity)


def _encode_words_as_chars(words_col: str) -> Column:
    """Encode each word as one character so that ``levenshtein`` gives a word-level distance."""

    def encode_word(word: Column) -> Column:
        return F.lpad(F.hex(F.array_position(F.col("words"), word) + 0x10000), 8, "0")

    return F.decode(
        F.unhex(F.array_join(F.transform(words_col, encode_word), "")), "UTF-32"
    )


def _deduplicate_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Keep the best match among overlapping notices, since related licenses share most words."""
    doc_window = Window.partitionBy("doc_key").orderBy("first_word", "template")
    end = F.col("first_word") + F.col("length")
    prev_max_end = F.max(end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_group = F.col("first_word") >= F.coalesce(prev_max_end, F.lit(0))
    grouped = spans.withColumn("opens", starts_group).withColumn(
        "place", F.count_if("opens").over(doc_window)
    )
    rank_window = Window.partitionBy("doc_key", "place").orderBy(
        F.desc("similarity"), "template"
    )
    return grouped.withColumn("rank", F.row_number().over(rank_window)).filter(
        "rank = 1"
    )
