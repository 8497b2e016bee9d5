"""Word-level language identification with backoff to progressively shorter character n-grams.

Scoring follows Jauhiainen et al. (2016). Spark counts every word in the labelled texts, and the
frequent words and n-grams form a model of bounded size. The model is broadcast, so labelling a
corpus requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inktrail.functions.literals import create_literal_df
from inktrail.functions.names import unique_column_name
from inktrail.llm.batches import map_batches, map_texts, text_slices
from inktrail.operators.skew import repartition_for_fanout
from inktrail.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
# Bounds the collected totals table. A column with more labels is unlikely to hold languages.
MAX_LANGUAGES = 2000

# Sentinel "order" for whole words. Character n-grams use orders 1 and up.
_WORD_ORDER = 0
# A feature missing from a language is assigned the minimum frequency divided by this factor.
_UNSEEN_PENALTY = 10


@dataclass(frozen=True)
class LanguageModel:
    """The trained ``languages``, most frequent first, and their broadcast scoring tables."""

    languages: list[str]
    _tables: Broadcast

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add or replace the ``lang_pred`` and ``score`` (0 to 1) columns.

        Uses the full ``text`` and no other column. Null texts and texts without letters are
        labelled ``und`` with score 0, as is every text if the model has no languages. A text with
        only unknown letters gets the most frequent language with score 0. Ties also go to the more
        frequent language.
        """
        temp_col = unique_column_name("_guess", docs)
        predicted = docs.withColumn(temp_col, self._guess())
        fields = {name: F.col(temp_col)[name] for name in ("lang_pred", "score")}
        return predicted.withColumns(fields).drop(temp_col)

    def keep_confident(
        self,
        docs: DataFrame,
        min_score: float = 0.5,
        languages: list[str] | None = None,
    ) -> DataFrame:
        """Filter to rows scoring at least ``min_score``, restricted to ``languages`` if given."""
        prediction = self._guess()
        is_allowed = prediction["lang_pred"].isin(
            self.languages if languages is None else languages
        )
        return docs.filter(is_allowed & (prediction["score"] >= min_score))

    def _guess(self) -> Column:
        languages, tables = self.languages, self._tables
        return map_texts(
            F.make_valid_utf8("text"),
            lambda texts: _score_texts(texts, languages, tables.value),
            "lang_pred string, score double",
        )


def train_language_model(
    docs: DataFrame, min_frequency: float = 1e-6, max_entries: int = 1_000_000
) -> LanguageModel:
    """Train on the ``text`` of every row with a non-null ``lang``, including duplicate rows.

    The model keeps the ``max_entries`` most frequent words and n-grams that reach
    ``min_frequency`` within a language. Out-of-vocabulary words are scored by their n-grams.
    """
    with scratch_scope():
        labelled = docs.select("lang", F.make_valid_utf8("text").alias("text")).dropna()
        words = map_batches(
            labelled, _count_words, "lang string, feature string, count bigint"
        )
        words = materialize(
            _sum_feature_counts(words.withColumn("order", F.lit(_WORD_ORDER)))
        )
        counts = words.unionByName(
            materialize(
                _sum_feature_counts(
                    _extract_ngrams(repartition_for_fanout(words, "feature"))
                )
            )
        )
        totals = counts.groupBy("lang", "order").agg(F.sum("count").alias("total"))
        max_rows = MAX_LANGUAGES * (MAX_NGRAM_LENGTH + 1)
        totals = [
            row.asDict()
            for row in totals.orderBy(F.desc("total"), "lang").take(max_rows + 1)
        ]
        if len(totals) > max_rows:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        totals_df = create_literal_df(
            docs.sparkSession, totals, "lang string, order int, total bigint"
        )
        entries = (
            counts.join(F.broadcast(totals_df), ["lang", "order"])
            .selectExpr("lang", "order", "feature", "count / total AS frequency")
            .filter(F.col("frequency") >= min_frequency)
            .orderBy(F.desc("frequency"), "order", "feature", "lang")
            .limit(max_entries)
            .toArrow()
        )
    languages = [total["lang"] for total in totals if total["order"] == _WORD_ORDER]
    tables = _tables(entries, languages, min_frequency / _UNSEEN_PENALTY)
    return LanguageModel(languages, docs.sparkSession.sparkContext.broadcast(tables))


def _sum_feature_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "order", "feature").agg(F.sum("count").alias("count"))


def _extract_ngrams(words: DataFrame) -> DataFrame:
    """Explode each distinct space-padded word into character n-grams with the word's count."""
    padded = words.selectExpr(
        "lang", "count", "split(' ' || feature || ' ', '') AS letters"
    )
    positions = padded.selectExpr(
        "*", "explode(sequence(0, size(letters) - 1)) AS place"
    )
    orders = range(1, MAX_NGRAM_LENGTH + 1)
    letters = [
        F.get("letters", F.col("place") + offset) for offset in range(MAX_NGRAM_LENGTH)
    ]
    ngram = F.coalesce(
        *(F.when(F.col("order") == n, F.concat(*letters[:n])) for n in orders)
    )
    ngrams = positions.withColumn("order", F.explode(F.lit(list(orders))))
    return ngrams.select("lang", "order", ngram.alias("feature"), "count").filter(
        "feature <> ' '"
    )


def _tables(
    entries: pa.Table, languages: list[str], unseen_frequency: float
) -> tuple[list[dict], list]:
    """Build per-order feature indices and per-language log ratios to ``unseen_frequency``."""
    indices: list[dict[str, int]] = [{} for _ in range(MAX_NGRAM_LENGTH + 1)]
    feature_ids = np.empty(len(entries), np.int64)
    n_features = 0
    keys = zip(entries["order"].to_pylist(), entries["feature"].to_pylist())
    for row, (order, feature) in enumerate(keys):
        feature_ids[row] = feature_id = indices[order].setdefault(feature, n_features)
        n_features += feature_id == n_features
    log_ratios = np.log(entries["frequency"].to_numpy() / unseen_frequency)
    lang_ids = pc.index_in(entries["lang"], pa.array(languages, pa.string())).to_numpy()
    return indices, [
        (feature_ids[lang_ids == n], log_ratios[lang_ids == n])
        for n in range(len(languages))
    ]


def _score_texts(
    texts: pa.Array, languages: list[str], tables: tuple
) -> pa.StructArray:
    indices, weights_by_language = tables
    vocabulary, word_ids, text_ids = _tokenize(texts)
    features = [
        _backoff_features(word, indices)
        for word in vocabulary.to_numpy(zero_copy_only=False)
    ]
    counts = np.fromiter(map(len, features), np.int64, len(features))
    feature_ids = np.fromiter(chain.from_iterable(features), np.int64)
    feature_word_ids = np.repeat(np.arange(len(features)), counts)
    totals = np.zeros((len(texts), max(1, len(languages))))
    for lang_id, (known_ids, weights) in enumerate(weights_by_language):
        dense = np.zeros(sum(map(len, indices)))
        dense[known_ids] = weights
        word_scores = np.bincount(
            feature_word_ids, dense[feature_ids], len(features)
        ) / np.maximum(counts, 1)
        totals[:, lang_id] = np.bincount(text_ids, word_scores[word_ids], len(texts))
    # Words in a text aren't independent, so divide by the square root of the scored word count.
    n_scored = np.bincount(text_ids, counts[word_ids] > 0, len(texts))
    logits = (totals - totals.max(axis=1)[:, None]) / np.sqrt(np.maximum(n_scored, 1))[
        :, None
    ]
    score = np.where(n_scored > 0, 1 / np.exp(logits).sum(axis=1), 0.0)
    has_words = np.bincount(text_ids, minlength=len(texts)) > 0
    best_lang_ids = np.where(has_words, totals.argmax(axis=1), len(languages))
    labels = pa.array([*languages, UNDETERMINED]).take(best_lang_ids)
    return pa.StructArray.from_arrays([labels, score], ["lang_pred", "score"])


def _backoff_features(word: str, indices: list[dict[str, int]]) -> list[int]:
    """Return the word's feature id, falling back to the ids of its longest known n-grams."""
    if word in indices[_WORD_ORDER]:
        return [indices[_WORD_ORDER][word]]
    padded = f" {word} "
    for order in range(MAX_NGRAM_LENGTH, 0, -1):
        index, starts = indices[order], range(len(padded) - order + 1)
        if known_ids := [
            index[ngram] for i in starts if (ngram := padded[i : i + order]) in index
        ]:
            return known_ids
    return []


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the lowercase vocabulary and each word occurrence's vocabulary and text indices.

    The expensive Unicode operations run once per distinct whitespace-delimited token.
    """
    raw_tokens = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = raw_tokens.flatten().dictionary_encode()
    letter_runs = pc.split_pattern_regex(
        pc.utf8_lower(encoded.dictionary), r"[^\pL\pM]+"
    )
    words = letter_runs.flatten().dictionary_encode()
    occurrences = pa.ListArray.from_arrays(letter_runs.offsets, words.indices).take(
        encoded.indices
    )
    word_ids = occurrences.flatten().to_numpy()
    text_ids = pc.list_parent_indices(raw_tokens).to_numpy()[
        pc.list_parent_indices(occurrences).to_numpy()
    ]
    has_letter = pc.match_substring_regex(words.dictionary, r"\pL")
    is_word = has_letter.to_numpy(zero_copy_only=False)[word_ids]
    return words.dictionary, word_ids[is_word], text_ids[is_word]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            vocabulary, word_ids, text_ids = _tokenize(batch["text"][row_slice])
            languages = batch["lang"][row_slice].dictionary_encode()
            occurrences = pa.table(
                {"lang": languages.indices.take(text_ids), "word": word_ids}
            )
            grouped = occurrences.group_by(["lang", "word"], use_threads=False)
            counts = grouped.aggregate([([], "count_all")])
            yield pa.record_batch(
                {
                    "lang": languages.dictionary.take(counts["lang"].to_numpy()),
                    "feature": vocabulary.take(counts["word"].to_numpy()),
                    "count": counts["count_all"].to_numpy(),
                }
            )
