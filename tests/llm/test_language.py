"""Language identification matches a reference implementation and is accurate on held-out text."""

import unicodedata
from collections import Counter, defaultdict
from itertools import groupby
from math import exp, log, sqrt

import pytest

from inktrail.llm import queries
from inktrail.llm.language import MAX_NGRAM_LENGTH, train_language_model
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    edge_case_rows,
    check_and_drop_conflicting_columns,
    prose,
)
from tests.support.rows import read_rows

TRAINING_ROWS = [
    (n, prose(60 - 10 * rank, n, language), language)
    for rank, language in enumerate(SYLLABLES)
    for n in range(8)
] + [(50, None, "west"), (51, "zzz unlabelled", None), (52, "123", "digits")]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(documents(spark, TRAINING_ROWS, ", lang string"))


def tokenize(text):
    runs = groupby(
        (text or "").lower(), lambda char: unicodedata.category(char)[0] in "LM"
    )
    return ["".join(run) for is_word, run in runs if is_word]


def extract_features(word, order):
    padded = f" {word} "
    ngrams = [padded[n : n + order] for n in range(len(padded) - order + 1)]
    return [ngram for ngram in ngrams if ngram != " "] if order else [word]


def reference_predict(text):
    counts = defaultdict(Counter)
    orders = [0, *range(MAX_NGRAM_LENGTH, 0, -1)]
    for _, sample, language in TRAINING_ROWS:
        for order in orders:
            for word in tokenize(sample):
                counts[language, order].update(extract_features(word, order))
    log_scores, n_scored_words = dict.fromkeys(SYLLABLES, 0.0), 0
    for word in tokenize(text):
        for order in orders:
            tables = {language: counts[language, order] for language in log_scores}
            if known_features := [
                f
                for f in extract_features(word, order)
                if any(t[f] for t in tables.values())
            ]:
                for language, table in tables.items():
                    log_probs = [
                        log(table[feature] / table.total() or 1e-7)
                        for feature in known_features
                    ]
                    log_scores[language] += sum(log_probs) / len(known_features)
                n_scored_words += 1
                break
    best = max(log_scores, key=log_scores.get)
    return best, 1 / sum(
        exp((score - log_scores[best]) / sqrt(n_scored_words))
        for score in log_scores.values()
    )


def test_scores_match_reference_backoff_model(spark, model):
    texts = [
        "Vik",
        "fjorfjorfjorfjorfjor",
        "xxguaxx",
        "a",
        "l e",
        "Pa vik, ко!",
        "ЖЕ-же da",
    ]
    actual = (
        model.identify(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    for row, text in zip(actual, texts, strict=True):
        language, score = reference_predict(text)
        assert (row.lang_pred, row.score) == (language, pytest.approx(score))


def test_edge_case_rows_have_defined_predictions(spark, model):
    rows = [*edge_case_rows(), (1, "12 + 3"), (2, "ελληνικά")]
    docs = documents(spark, [(*row, "stale") for row in rows], ", SCORE string")
    actual = model.identify(docs).collect()
    predictions = {row.doc_id: (row.lang_pred, round(row.score, 3)) for row in actual}
    assert len(actual) == len(rows) and model.languages == list(SYLLABLES)
    assert {predictions[n] for n in (9001, 9002, 9003, 1)} == {("und", 0)}
    assert (predictions[2], predictions[9006], predictions[9007]) == (
        ("north", 0),
        ("north", 1),
        ("north", 1),
    )


def test_long_text_is_not_truncated(spark, model):
    text = f"{prose(20_000, 1, 'north')} {prose(40_000, 2, 'east')}"
    assert model.identify(documents(spark, [(1, text)])).first().lang_pred == "east"


def test_filters_by_confidence_and_language(spark, model):
    rows = [
        (1, prose(30, 70, "south")),
        (2, prose(30, 71, "east")),
        (3, "ελληνικά"),
        (4, None),
    ]
    docs = documents(spark, rows)
    assert (
        check_and_drop_conflicting_columns(model.keep_confident(docs), docs) == rows[:2]
    )
    assert (
        check_and_drop_conflicting_columns(
            model.keep_confident(docs, languages=["east"]), docs
        )
        == rows[1:2]
    )


def test_small_model_backs_off_to_character_features(spark):
    small_model = train_language_model(
        documents(spark, TRAINING_ROWS, ", lang string"), max_entries=60
    )
    docs = documents(
        spark, [(n, prose(50, 80, language)) for n, language in enumerate(SYLLABLES)]
    )
    assert [row.lang_pred for row in small_model.identify(docs).collect()] == list(
        SYLLABLES
    )


def test_predicts_undetermined_without_training_data(spark):
    empty_docs = documents(spark, [], ", lang string")
    model = train_language_model(empty_docs)
    assert model.identify(empty_docs).isEmpty()
    assert model.identify(documents(spark, [(1, "vik")])).first()[-2:] == ("und", 0)


def test_accuracy_on_held_out_sample_documents(spark, sample_folder):
    labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_folder, "documents")
    }
    held_out = (
        queries.predict_document_languages(spark, sample_folder)
        .filter("held_out")
        .collect()
    )
    assert len(held_out) > 200
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.99 * len(
        held_out
    )


def test_invalid_utf8_does_not_affect_other_words(spark):
    # The text deliberately contains invalid UTF-8.
    docs = spark.sql(
        "SELECT 'north' AS lang, 'vik ' || string(X'FFC3') || ' ja' AS text"
    )
    assert train_language_model(docs).identify(docs).select("lang_pred").first() == (
        "north",
    )
