"""Quality rules whose thresholds adapt to each language and source.

German words are longer than English ones, and a code forum uses more symbols than a newspaper, so
no fixed cutoff works everywhere. A document fails a rule if its signal is far outside the quartiles
of its peer group. Unlike a percentile cutoff, this drops nothing from a group with no outliers.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.llm import sketches
from inktrail.llm.documents import doc_key, drop_documents
from inktrail.llm.signals import text_counts
from inktrail.operators.skew import salted_join
from inktrail.scratch import materialize

# Applies regardless of peer group: too few words to evaluate, or over 20% repeated words.
BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


class Rule(NamedTuple):
    """A signal, as a SQL expression over text counts, and whether low or high outliers fail.

    ``least_spread`` is a floor on the interquartile range (IQR), for near-constant peer groups.
    """

    signal: str
    least_spread: float
    fails_low: bool = False
    fails_high: bool = True


RULES = {
    "word_length": Rule("word_chars / n_words", 0.25, fails_low=True),
    "symbols": Rule("n_symbols / n_words", 0.02),
    "letters": Rule("n_letters / word_chars", 0.04, fails_low=True, fails_high=False),
    "capitals": Rule("n_capitals / word_chars", 0.04),
    "exclamations": Rule("n_exclamations / n_words", 0.04),
    "repeated_lines": Rule("n_dup_lines / n_lines", 0.1),
}

# Sketched along with the rule signals to estimate each peer group's typical document length.
_LENGTH_SIGNAL = "n_words"


def measure(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``doc_key``, ``peers`` (language and source) and text counts per row.

    The result is materialized so that downstream steps don't rescan the text.
    """
    peers = (
        F.struct("lang", "source")
        .cast("struct<lang: string, source: string>")
        .alias("peers")
    )
    counts_df = docs.select(
        "doc_id", doc_key(), peers, text_counts("text").alias("counts")
    )
    metrics_df = counts_df.select("doc_id", "doc_key", "peers", "counts.*")
    return materialize(
        metrics_df.withColumn("base_failed", F.expr(BASE_FAILURE_CONDITION))
    )


def sketch_signals(metrics_df: DataFrame) -> DataFrame:
    """Build a quantile sketch per ``peers`` and ``signal`` from documents passing the base rules.

    Store the result and union it with the next crawl's to evaluate both with the same thresholds.
    """
    signals = {_LENGTH_SIGNAL: "double(n_words)"} | {
        name: rule.signal for name, rule in RULES.items()
    }
    stack_args = ", ".join(f"'{name}', {signal}" for name, signal in signals.items())
    valid_df = metrics_df.filter("NOT base_failed")
    values_df = valid_df.selectExpr(
        "peers", f"stack({len(signals)}, {stack_args}) AS (signal, value)"
    )
    return sketches.sketch(values_df, ["peers", "signal"], "value")


def compute_baselines(sketches_df: DataFrame, min_peers: int = 50) -> DataFrame:
    """Compute each signal's lower and upper quartiles (``norms``) per ``peers`` group.

    A group with fewer than ``min_peers`` documents falls back to the merged sketch for its
    language, or for the whole corpus if that is also too small.
    """
    scopes = F.expr("""explode(array(
        named_struct('breadth', 0, 'lang', peers.lang, 'source', peers.source),
        named_struct('breadth', 1, 'lang', peers.lang, 'source', NULL),
        named_struct('breadth', 2, 'lang', NULL, 'source', NULL)
    ))""")
    sketches_df = materialize(sketches_df)
    merged_df = sketches.merge(
        sketches_df.withColumn("scope", scopes), ["scope", "signal"]
    )
    quartiles_df = sketches.quantiles(
        merged_df, ["scope", "signal"], low=0.25, high=0.75
    )
    signal_quartiles = (
        F.max(F.when(F.col("signal") == name, F.struct("low", "high"))).alias(name)
        for name in (_LENGTH_SIGNAL, *RULES)
    )
    eligible_df = quartiles_df.filter(
        (F.col("count") >= min_peers) | (F.col("scope.breadth") == 2)
    )
    baselines_df = eligible_df.groupBy("scope").agg(
        F.struct(*signal_quartiles).alias("norms")
    )
    scopes_df = sketches_df.select("peers").distinct().withColumn("scope", scopes)
    narrowest_baseline = F.min_by("norms", "scope.breadth").alias("norms")
    return materialize(
        salted_join(scopes_df, baselines_df, ["scope"])
        .groupBy("peers")
        .agg(narrowest_baseline)
    )


def apply_baselines(
    metrics_df: DataFrame, baselines_df: DataFrame, tolerance: float = 3.0
) -> DataFrame:
    """Add ``failed_rules`` and ``kept`` to the output of ``measure``.

    The thresholds are ``tolerance`` IQRs beyond the quartiles (Tukey's fences). They widen for
    documents shorter than most of their peers, since short documents have noisier signals. Groups
    without a baseline are subject only to the base rules.
    """
    length_factor = F.sqrt(
        F.greatest(F.col(f"norms.{_LENGTH_SIGNAL}.low") / F.col("n_words"), F.lit(1.0))
    )
    failures = (
        F.when(_fails_rule(name, tolerance * length_factor), name) for name in RULES
    )
    failed_rules = F.when(
        ~F.col("base_failed"), F.array_compact(F.array(*failures))
    ).otherwise(F.array())
    evaluated_df = salted_join(metrics_df, baselines_df, ["peers"], "left").withColumn(
        "failed_rules", failed_rules
    )
    return evaluated_df.drop("norms").selectExpr(
        "*", "NOT base_failed AND size(failed_rules) = 0 kept"
    )


def evaluate_rules(
    docs: DataFrame, tolerance: float = 3.0, min_peers: int = 50
) -> DataFrame:
    """Evaluate each row against baselines computed from ``docs``; see ``apply_baselines``.

    Null text has no words and fails the base rules, which skips the remaining rules. A null
    ``lang`` or ``source`` is a regular grouping value. Duplicate rows are counted and evaluated
    separately. A value exactly on a threshold passes. Other columns are ignored.
    """
    metrics_df = measure(docs)
    return apply_baselines(
        metrics_df, compute_baselines(sketch_signals(metrics_df), min_peers), tolerance
    )


def filter_by_rules(
    docs: DataFrame, tolerance: float = 3.0, min_peers: int = 50
) -> DataFrame:
    """Drop the documents that ``evaluate_rules`` rejects under any language or source."""
    return drop_documents(
        docs, evaluate_rules(docs, tolerance, min_peers).filter("NOT kept")
    )


def _fails_rule(name: str, iqr_multiplier: Column) -> Column:
    rule = RULES[name]
    low = F.col(f"norms.{name}.low")
    high = F.col(f"norms.{name}.high")
    value = F.expr(rule.signal)
    margin = iqr_multiplier * F.greatest(high - low, F.lit(rule.least_spread))
    return ((value < low - margin) & rule.fails_low) | (
        (value > high + margin) & rule.fails_high
    )
