"""Streaming sinks merge batches correctly, limit write amplification and delete replaced files."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from inktrail.streaming import sinks
from inktrail.streaming.sinks import DailyTable, KeyedTable
from tests.support.compare import assert_same_rows
from tests.support.rows import create_dataframe

SCHEMA = "key string, value bigint"
BATCHES = [
    [("a", 1), (None, 2)],
    [("b", 3)],
    [("a", None)],
    [(None, 5), ("b", 1)],
    [("c", 7)],
]


@pytest.fixture(autouse=True)
def merge_every_two_batches(monkeypatch):
    monkeypatch.setattr(sinks, "BATCHES_PER_MERGE", 2)


def _list_data_paths(table_path):
    return set(Path(table_path, "data").iterdir())


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        ({}, [("a", None), ("b", 1), ("c", 7), (None, 5)]),
        ({"merge": F.sum}, [("a", 1), ("b", 4), ("c", 7), (None, 7)]),
    ],
    ids=["latest", "sum"],
)
def test_batches_apply_exactly_once_across_compactions_and_replays(
    spark, tmp_path, options, expected
):
    for batch_id, batch in enumerate(BATCHES):
        for _ in range(2):
            table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], **options)
            table.upsert(create_dataframe(spark, SCHEMA, batch).coalesce(1), batch_id)
    assert_same_rows(table.read(), expected)
    assert len(table.read().inputFiles()) == 2


def test_small_upsert_does_not_rewrite_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    for batch_id in range(2):
        table.upsert(
            spark.range(1000).selectExpr("string(id) AS key", "id AS value"), batch_id
        )
    paths_before = _list_data_paths(tmp_path)
    table.upsert(create_dataframe(spark, SCHEMA, [("5", -1)]), 2)
    (new_path,) = _list_data_paths(tmp_path) - paths_before
    assert spark.read.parquet(str(new_path)).count() == 1
    assert_same_rows(table.read().filter("key IN ('5', '6')"), [("5", -1), ("6", 6)])


def test_deletes_only_replaced_files_from_current_run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "KEPT_VERSIONS", 0)
    KeyedTable(spark, str(tmp_path), SCHEMA, ["key"]).upsert(
        create_dataframe(spark, SCHEMA, BATCHES[0]), 0
    )
    previous_run_paths = _list_data_paths(tmp_path)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(create_dataframe(spark, SCHEMA, BATCHES[1]), 1)
    assert (
        previous_run_paths < _list_data_paths(tmp_path)
        and len(_list_data_paths(tmp_path)) == 2
    )
    assert_same_rows(table.read(), BATCHES[0] + BATCHES[1])


def test_daily_compaction_rewrites_each_row_at_most_once(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path), "id bigint", F.timestamp_seconds(F.lit(0)))
    for batch_id in range(10):
        table.append_batch(
            spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
        )
    written_df = spark.read.option("recursiveFileLookup", True).parquet(
        str(tmp_path / "data")
    )
    assert_same_rows(
        written_df.groupBy("id").count(), [(n, 2) for n in range(9)] + [(9, 1)]
    )
    assert_same_rows(table.read(["1970-01-01"]), spark.range(10))
    time_range_df = spark.sql(
        "SELECT timestamp'0001-01-02' AS first, timestamp'9999-01-01' AS last"
    )
    assert table.days_spanned(time_range_df, "first", "last") == {"1970-01-01"}
