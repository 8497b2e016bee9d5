"""A positive-unlabelled (PU) quality classifier trained on trusted documents and the corpus.

Most of a corpus is good, so treating it as the negative class would train a model to reject good
text. Instead, the positive class prior is estimated (Garg et al., 2021), and the model minimises
the non-negative PU risk of Kiryo et al. (2017), which corrects for the positives in the corpus.
"""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cache, partial
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.llm.batches import Batches, map_batches
from inktrail.llm.signals import text_counts
from inktrail.operators.skew import salted_join
from inktrail.scratch import StagedResult, materialize, stage

# Added to each ratio's denominator, since ratios are noisy for very short texts.
_SMOOTHING = 5


def _smoothed_ratio(numerator: str, denominator: str) -> Callable[[Column], Column]:
    return lambda counts: F.least(
        counts[numerator] / (counts[denominator] + _SMOOTHING), F.lit(1.0)
    )


def _lexical_diversity(counts: Column) -> Column:
    """Compute Herdan's C, which is far less sensitive to text length than the type-token ratio."""
    return F.log(counts["n_distinct_words"] + _SMOOTHING) / F.log(
        counts["n_words"] + _SMOOTHING
    )


FEATURES = {
    "symbols": _smoothed_ratio("n_symbols", "word_chars"),
    "letters": _smoothed_ratio("n_letters", "word_chars"),
    "digits": _smoothed_ratio("n_digits", "word_chars"),
    "capitals": _smoothed_ratio("n_capitals", "n_letters"),
    "words_per_character": _smoothed_ratio("n_words", "word_chars"),
    "symbols_per_word": _smoothed_ratio("n_symbols", "n_words"),
    "stops_per_word": _smoothed_ratio("n_stops", "n_words"),
    "exclamations_per_word": _smoothed_ratio("n_exclamations", "n_words"),
    "lines_per_word": _smoothed_ratio("n_lines", "n_words"),
    "variety": _lexical_diversity,
    "echoed_words": _smoothed_ratio("n_echoes", "n_words"),
    "repeated_words": _smoothed_ratio("n_repeat_words", "n_words"),
    "repeated_lines": _smoothed_ratio("n_dup_lines", "n_lines"),
}

_STEPS, _STEP_SIZE = 600, 0.1
# The weight decay is this value divided by the number of trusted documents.
_DECAY = 0.005
_SCORE_BINS = 1000

# Up to this many examples are collected to the driver: the same fit without a Spark job per step.
LOCAL_EXAMPLES = 50_000
_EXAMPLES_PER_TASK = 100_000
# Fixed-point resolution. Summing integer multiples of it makes the result order-independent.
_GRAIN = 2.0**-40


@dataclass(frozen=True)
class QualityModel:
    """A logistic model with a weight for each of the ``FEATURES``, and the estimated ``prior``."""

    weights: dict[str, float]
    bias: float
    prior: float

    def score(self, counts: Column) -> Column:
        """Return a 0 to 1 quality score from ``text_counts``. Texts without words score 0."""
        probability = _logistic_score(counts, [*self.weights.values(), self.bias])
        return F.when(counts["n_words"] > 0, probability).otherwise(0.0)

    def keep_good(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Filter to rows whose full ``text`` scores at least ``min_score``, keeping all columns."""
        return docs.filter(self.score(text_counts("text")) >= min_score)


def measure(docs: DataFrame) -> DataFrame:
    """Materialize each row's ``doc_id`` and ``counts`` so later steps don't re-read the text."""
    return materialize(docs.select("doc_id", text_counts("text").alias("counts")))


def train_quality_model(
    doc_stats: DataFrame, trusted: DataFrame, sample_rows: int = 50_000
) -> QualityModel:
    """Train on the output of ``measure``, using the ``doc_id`` values in ``trusted`` as positives.

    The prior and weights are fitted on all documents. Only the positive term of the risk uses a
    hash-based sample, of at most ``sample_rows``. Documents are deduplicated by their counts, since
    a heavily duplicated good text would otherwise look like a cluster of negatives. Texts without
    words are excluded, and null, duplicate or unknown trusted ids have no effect. With no trusted
    documents, every text with at least one word scores 0.5.
    """
    labels = trusted.select(
        F.col("doc_id").cast("bigint"), F.lit(True).alias("is_trusted")
    )
    corpus = doc_stats.selectExpr("bigint(doc_id) doc_id", "counts").filter(
        "counts.n_words > 0"
    )
    labelled = salted_join(corpus, labels.distinct(), ["doc_id"], "left")
    examples = labelled.groupBy("counts").agg(F.max("is_trusted").alias("is_trusted"))
    corpus = stage(examples, trusted=F.count("is_trusted"))
    weights, prior = np.zeros(len(FEATURES) + 1), 0.5
    if corpus.figures["trusted"]:
        positives = _sample_features(
            corpus.rows.filter("is_trusted"), corpus.figures["trusted"], sample_rows
        )
        with _corpus_averager(corpus) as compute_means:
            ranking_weights = _fit_weights(
                positives, compute_means, _log_loss_gradients, lambda scores: scores
            )
            prior = estimate_prior(*_score_histograms(corpus.rows, ranking_weights))
            gradient_fn = partial(non_negative_risk_slopes, prior=prior)
            weights = _fit_weights(
                positives,
                compute_means,
                gradient_fn,
                lambda scores: scores * (1 - scores),
            )
    corpus.discard()
    return QualityModel(
        dict(zip(FEATURES, weights.tolist())), float(weights[-1]), prior
    )


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the positive class prior from two score histograms, ordered highest score first.

    The top bins contain only positives, so there the ratio of the unlabelled to the positive
    cumulative fraction equals the prior. The threshold is chosen to minimise the ratio's upper
    confidence bound. The lower bound is returned, since an overestimated prior would leave no
    probability mass for negatives.
    """
    positive_tail = np.maximum(np.cumsum(positives), 1) / positives.sum()
    ratio = np.cumsum(unlabelled) / unlabelled.sum() / positive_tail
    error = (1 / np.sqrt(positives.sum()) + 1 / np.sqrt(unlabelled.sum())) / (
        2 * positive_tail
    )
    cutoff = np.argmin(ratio + 3 * error)
    return float(np.clip(ratio[cutoff] - error[cutoff], ratio[cutoff] * 2 / 3, 1.0))


def non_negative_risk_slopes(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient of the sigmoid-loss risk with respect to each logit, given the scores.

    The risk is ``prior * mean(1 - positives) + max(0, mean(unlabelled) - prior *
    mean(positives))``. The second term estimates the loss on negatives. An estimate below 0
    indicates overfitting, in which case the gradients push it back up instead.
    """
    positive_grad = prior * positives * (1 - positives) / len(positives)
    unlabelled_grad = unlabelled * (1 - unlabelled) / len(unlabelled)
    if unlabelled.mean() < prior * positives.mean():
        return positive_grad, -unlabelled_grad
    return -2 * positive_grad, unlabelled_grad


def _log_loss_gradients(
    positives: np.ndarray, unlabelled: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return gradients of the positive-vs-unlabelled log loss, whose ranking needs no prior."""
    return (positives - 1) / len(positives), unlabelled / len(unlabelled)


@contextmanager
def _corpus_averager(corpus: StagedResult) -> Iterator[Callable]:
    """Yield a function of ``(weights, pull)`` that averages gradient terms over all examples.

    ``pull`` maps scores to gradient magnitudes. The function returns the means of each feature
    times the magnitude, of the magnitude, and of the score.
    """

    def to_means(sums: np.ndarray) -> np.ndarray:
        return (sums / corpus.count).astype(float) * _GRAIN

    if corpus.count <= LOCAL_EXAMPLES:
        feature_matrix = _sample_features(corpus.rows, corpus.count, corpus.count)
        yield lambda *args: to_means(_gradient_sums(feature_matrix, *args))
        return
    features = corpus.rows.select(*_named_feature_columns())
    serialized = map_batches(features, _serialize_batches, "block binary").rdd
    n_features = len(FEATURES)
    blocks = serialized.map(
        lambda row: np.frombuffer(row.block).reshape(-1, n_features)
    )
    blocks = blocks.coalesce(corpus.count // _EXAMPLES_PER_TASK + 1)
    # Cache deserialized blocks to avoid decompressing them on every step.
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield lambda *args: to_means(
            blocks.mapPartitions(partial(_partition_gradient_sums, *args)).reduce(add)
        )
    finally:
        blocks.unpersist()


def _gradient_sums(rows: np.ndarray, weights: np.ndarray, pull: Callable) -> np.ndarray:
    """Compute fixed-point sums for ``_corpus_averager``, per column to avoid copying the matrix."""

    def integer_sum(terms: np.ndarray) -> int:
        return int(terms.astype(np.int64).sum())

    scores = (
        1 + np.tanh((np.einsum("ij,j->i", rows, weights[:-1]) + weights[-1]) / 2)
    ) / 2
    scaled_grads = pull(scores) / _GRAIN
    feature_sums = (integer_sum(column * scaled_grads) for column in rows.T)
    return np.array(
        [*feature_sums, integer_sum(scaled_grads), integer_sum(scores / _GRAIN)], object
    )


def _partition_gradient_sums(
    weights: np.ndarray, pull: Callable, blocks: Iterable[np.ndarray]
) -> Iterator[np.ndarray]:
    _freeze_worker_gc()
    return (_gradient_sums(rows, weights, pull) for rows in blocks)


@cache
def _freeze_worker_gc() -> None:
    """Exclude the worker's existing objects from the garbage collection run after each task.

    Traversing the imported libraries takes several times longer than computing a task's sums.
    """
    gc.freeze()


def _serialize_batches(batches: Batches) -> Batches:
    for batch in batches:
        yield pa.record_batch({"block": [_to_feature_matrix(batch).tobytes()]})


def _to_feature_matrix(features: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([column.to_numpy() for column in features.columns])


def _fit_weights(
    positives: np.ndarray,
    compute_means: Callable,
    gradient_fn: Callable,
    pull: Callable,
) -> np.ndarray:
    """Fit weights and bias with full-batch Adam, centring features on the mean of the positives.

    ``pull`` maps an unlabelled example's score to its gradient magnitude. All unlabelled gradients
    have the same sign, which is determined by their mean score.
    """
    centre = positives.mean(axis=0)
    trusted = np.c_[positives - centre, np.ones(len(positives))]
    decay = np.append(np.full(len(centre), _DECAY / len(positives)), 0)
    weights, momentum, variance = np.zeros((3, len(decay)))
    for step in range(1, _STEPS + 1):
        means = compute_means(
            np.append(weights[:-1], weights[-1] - weights[:-1] @ centre), pull
        )
        unlabelled_grad = means[:-1] - np.append(centre, 0) * means[-2]
        positive_grad, grad_at_mean = gradient_fn(
            (1 + np.tanh(trusted @ weights / 2)) / 2, means[-1:]
        )
        gradient = (
            positive_grad @ trusted
            + np.sign(grad_at_mean) * unlabelled_grad
            + decay * weights
        )
        momentum = 0.9 * momentum + 0.1 * gradient
        variance = 0.99 * variance + 0.01 * gradient**2
        scale = np.sqrt(variance / (1 - 0.99**step)) + 1e-8
        weights = weights - _STEP_SIZE * momentum / (1 - 0.9**step) / scale
    return np.append(weights[:-1], weights[-1] - weights[:-1] @ centre)


def _feature_columns(counts: Column) -> list[Column]:
    return [feature(counts) for feature in FEATURES.values()]


def _named_feature_columns() -> list[Column]:
    return [
        column.alias(name)
        for name, column in zip(FEATURES, _feature_columns(F.col("counts")))
    ]


def _logistic_score(counts: Column, weights: list[float]) -> Column:
    terms = (
        feature * weight for feature, weight in zip(_feature_columns(counts), weights)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(weights[-1]))))


def _sample_features(rows: DataFrame, count: int, size: int) -> np.ndarray:
    """Sample features for at most ``size`` of the ``count`` rows, independently of partitioning."""
    sample_key = F.pmod(F.xxhash64("counts"), F.lit(1 << 53)) / (1 << 53)
    # Prefilter with a wide margin so that each task doesn't have to emit ``size`` rows.
    candidates = rows.filter(sample_key < (2 * size + 50) / count)
    return _to_feature_matrix(
        candidates.orderBy(sample_key)
        .limit(size)
        .select(*_named_feature_columns())
        .toArrow()
    )


def _score_histograms(corpus: DataFrame, weights: np.ndarray) -> np.ndarray:
    score_bin = F.floor(
        _logistic_score(F.col("counts"), weights.tolist()) * _SCORE_BINS
    )
    bins = corpus.groupBy(score_bin).agg(F.count("is_trusted"), F.count("*")).collect()
    return np.array(sorted(bins, reverse=True)).T[1:]
