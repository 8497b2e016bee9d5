"""Quantile sketches are accurate and mergeable, and thresholds adapt per language and source."""

from math import ceil
from random import Random

import pytest

from inktrail.llm import rules, sketches
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    check_and_drop_conflicting_columns,
    prose,
)
from tests.support.compare import assert_same_rows
from tests.support.rows import create_dataframe

GROUP_COLUMNS_DDL = ", lang string, source string"


def code(seed):
    """Return synthetic text with the symbol density of source code."""
    return prose(100, seed).replace(" ", " && ", 30)


def test_merged_sketches_match_single_sketch_and_are_accurate(spark):
    rng = Random(1)
    values = [0.0] * 300 + [rng.lognormvariate(0, 3) for _ in range(2701)]
    rows = [(None, n % 7, value) for n, value in enumerate([*values, None])]
    df = create_dataframe(spark, "key int, part int, value double", rows)
    merged = sketches.merge(sketches.sketch(df, ["key", "part"], "value"), ["key"])
    assert_same_rows(merged, sketches.sketch(df, ["key"], "value"))
    probabilities = {"low": 0.05, "quartile": 0.25, "median": 0.5, "top": 1.0}
    actual = sketches.quantiles(merged, ["key"], **probabilities).first()
    assert actual["count"] == len(values)
    for name, probability in probabilities.items():
        exact = sorted(values)[ceil(probability * len(values)) - 1]
        assert actual[name] == pytest.approx(exact, rel=sketches.RELATIVE_ERROR)


@pytest.mark.parametrize("scale", ["spark", "as_if_huge"])
def test_thresholds_depend_on_language_and_source(request, spark, scale):
    request.getfixturevalue(scale)
    baseline_rows = [(n, prose(100, n), "north", "news") for n in range(300)]
    baseline_rows += [(n, code(n), "north", "forum") for n in range(300, 330)]
    baseline_rows += [(n, code(n), "south", None) for n in range(330, 360)]
    group_by_doc_id = {
        1000: ("north", "news"),
        1001: ("north", "forum"),
        1002: ("north", "tiny"),
        1003: ("south", "tiny"),
        1004: (None, None),
    }
    docs = documents(
        spark,
        baseline_rows + [(n, code(7), *group) for n, group in group_by_doc_id.items()],
        GROUP_COLUMNS_DDL,
    )
    rejected = rules.evaluate_rules(docs, min_peers=20).filter("NOT kept").collect()
    assert sorted(row.doc_id for row in rejected) == [1000, 1002, 1004]
    assert all(
        "symbols" in row.failed_rules and not row.base_failed for row in rejected
    )


def test_stored_sketches_provide_baselines_for_later_crawl(spark):
    previous_docs = documents(
        spark,
        [(n, prose(100, n), "north", "news") for n in range(60)],
        GROUP_COLUMNS_DDL,
    )
    new_rows = [(n, code(n), "north", "news") for n in range(5)]
    new_signals = rules.measure(documents(spark, new_rows, GROUP_COLUMNS_DDL))
    new_sketches = rules.sketch_signals(new_signals)
    combined_sketches = new_sketches.union(
        rules.sketch_signals(rules.measure(previous_docs))
    )
    for sketch_df, expected_count in [(new_sketches, 5), (combined_sketches, 0)]:
        assert (
            rules.apply_baselines(new_signals, rules.compute_baselines(sketch_df))
            .filter("kept")
            .count()
            == expected_count
        )


def test_edge_case_rows_fail_base_rules_or_pass_unchanged(spark):
    rows = [(*row, None, None) for row in edge_case_rows()]
    docs = documents(spark, rows, GROUP_COLUMNS_DDL)
    assert rules.evaluate_rules(docs).count() == len(rows)
    valid_rows = [row for row in rows if len((row[1] or "").split()) >= 10]
    assert_same_rows(
        check_and_drop_conflicting_columns(rules.filter_by_rules(docs), docs),
        valid_rows,
    )


def test_empty_input_returns_no_rows(spark):
    assert rules.evaluate_rules(documents(spark, [], GROUP_COLUMNS_DDL)).isEmpty()
