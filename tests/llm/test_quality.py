"""The classifier learns to reject low-quality text from positive and unlabelled examples only."""

import gc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from inktrail.llm import quality, queries
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    check_and_drop_conflicting_columns,
    prose,
    words,
)
from tests.support.compare import assert_same_rows
from tests.support.rows import create_dataframe, read_rows

# Three synthetic corruptions for generating low-quality text.
TEXT_CORRUPTIONS = (
    lambda tokens: " ".join(f"{word}###" for word in tokens),
    lambda tokens: " ".join(f"{word.upper()}!!" for word in tokens),
    lambda tokens: " ".join(tokens[:2] * 40),
)


def corpus(n_good, n_junk):
    corrupted_rows = [
        (n, TEXT_CORRUPTIONS[n % 3](words(80, n)))
        for n in range(n_good, n_good + n_junk)
    ]
    return [(n, prose(40 + n % 200, n)) for n in range(n_good)] + corrupted_rows


def learn(spark, docs, trusted_ids, **options):
    trusted_df = create_dataframe(
        spark, "doc_id bigint", [(doc_id,) for doc_id in trusted_ids]
    )
    return quality.train_quality_model(quality.measure(docs), trusted_df, **options)


@pytest.mark.parametrize(("good", "junk"), [(900, 100), (400, 600), (1000, 0)])
def test_estimates_prior_and_removes_only_low_quality_rows(spark, good, junk):
    rows = corpus(good, junk)
    docs = documents(spark, rows)
    model = learn(spark, docs, range(0, good, 2))
    assert model.prior == pytest.approx(good / len(rows), abs=0.08)
    assert_same_rows(
        check_and_drop_conflicting_columns(model.keep_good(docs, 0.3), docs),
        rows[:good],
    )


def test_duplicates_of_unlabelled_positive_do_not_affect_model(spark):
    rows = corpus(450, 50)
    duplicates = [(1000 + n, rows[1][1]) for n in range(1000)]
    baseline_model, model_with_duplicates = (
        learn(spark, documents(spark, input_rows), range(0, 450, 2))
        for input_rows in (rows, rows + duplicates)
    )
    assert baseline_model == model_with_duplicates


def test_sampled_training_is_independent_of_partitioning(spark):
    docs = documents(spark, corpus(800, 200))
    first_model, second_model = (
        learn(spark, docs.repartition(n_partitions), range(0, 800, 2), sample_rows=150)
        for n_partitions in (1, 7)
    )
    assert (
        first_model == second_model and first_model.keep_good(docs, 0.3).count() == 800
    )


def test_trusted_sample_limit_does_not_downsample_corpus(spark):
    docs = documents(spark, corpus(400, 100))
    trusted_ids = range(0, 400, 4)
    assert learn(spark, docs, trusted_ids, sample_rows=100) == learn(
        spark, docs, trusted_ids
    )


def test_distributed_training_matches_local_training(spark, monkeypatch, as_if_huge):
    docs = documents(spark, corpus(400, 100))
    trusted_ids = range(0, 400, 4)
    # Each training step runs a Spark job, and a few steps are enough to expose any difference.
    monkeypatch.setattr(quality, "_STEPS", 10)
    local_model = learn(spark, docs, trusted_ids)
    monkeypatch.setattr(quality, "LOCAL_EXAMPLES", 0)
    monkeypatch.setattr(quality, "_EXAMPLES_PER_TASK", 200)
    assert learn(spark, docs.repartition(7), trusted_ids) == local_model


def test_gradient_step_excludes_most_worker_objects_from_gc(spark):
    def run_gradient_step(_):
        blocks = [np.arange(6.0).reshape(3, 2)]
        (sums,) = quality._partition_gradient_sums(
            np.zeros(3), lambda scores: scores, blocks
        )
        return (
            (sums * quality._GRAIN).tolist(),
            len(gc.get_objects()),
            gc.get_freeze_count(),
        )

    ((sums, n_tracked, n_frozen),) = (
        spark.sparkContext.parallelize([0], 1).map(run_gradient_step).collect()
    )
    assert sums == [3, 4.5, 1.5, 1.5] and n_tracked < n_frozen


@pytest.mark.parametrize(
    ("unlabelled", "goal"),
    [([1, -1, 2], sum), ([-3, -1, -2], lambda risks: -risks[1])],
    ids=["sound", "overfitted"],
)
def test_non_negative_risk_gradients_match_finite_differences(unlabelled, goal):
    def compute_scores(logits):
        return np.split(1 / (1 + np.exp(-logits)), [3])

    def compute_risk(logits):
        positive_scores, unlabelled_scores = compute_scores(logits)
        return goal(
            [
                0.6 * (1 - positive_scores).mean(),
                unlabelled_scores.mean() - 0.6 * positive_scores.mean(),
            ]
        )

    logits = np.array([1.0, 2.0, 0.0, *unlabelled])
    expected = [
        (compute_risk(logits + step) - compute_risk(logits)) * 1e6
        for step in np.eye(6) / 1e6
    ]
    gradients = quality.non_negative_risk_slopes(*compute_scores(logits), 0.6)
    assert np.concatenate(gradients) == pytest.approx(expected, abs=1e-5)


def test_edge_case_rows_have_defined_scores(spark, as_if_huge):
    rows = corpus(150, 30) + edge_case_rows()
    docs = documents(spark, rows)
    model = learn(spark, docs, [*range(100), 5, 5, None, -1, 9001])
    scores = (
        quality.measure(docs).select("doc_id", model.score(F.col("counts"))).collect()
    )
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert [dict(scores)[doc_id] for doc_id in (9001, 9002, 9003)] == [0, 0, 0]
    assert dict(scores)[9006] > 0.8


def test_keeps_all_documents_without_trusted_examples(spark):
    docs = documents(spark, corpus(5, 5))
    empty_docs = documents(spark, [])
    assert learn(spark, docs, []).keep_good(docs, 0.3).count() == 10
    assert learn(spark, empty_docs, [1]).keep_good(empty_docs, 0.3).isEmpty()


def test_held_out_labels_are_predicted_and_excluded_from_trusted_set(
    spark, sample_folder
):
    labels = {
        row["doc_id"]: row["quality"] for row in read_rows(sample_folder, "labels")
    }
    scored_rows = queries.quality_scores(spark, sample_folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in scored_rows
    )
    predictions = {
        row.doc_id: row.predicted
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    }
    assert (
        sum(labels[doc_id] == predicted for doc_id, predicted in predictions.items())
        >= 0.97 * len(predictions)
        > 50
    )
    trusted_rows = queries.trusted_documents(spark, sample_folder).collect()
    assert not predictions.keys() & {row.doc_id for row in trusted_rows}
