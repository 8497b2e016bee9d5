"""Intermediate results, written as Parquet to the cluster's shared checkpoint directory.

Materializing a result truncates its lineage, survives executor loss, and gives the planner its
actual size, so that Spark broadcasts it when it is small and shuffles it otherwise.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from inktrail.sources.files import HadoopFiles

# Below this input size, an extra Spark job costs more than the shuffle it could avoid.
LARGE_INPUT_BYTES = 64 << 20

_RUN_FOLDER = f"inktrail-{uuid.uuid4().hex}"
_scopes: ContextVar[tuple[list[StagedResult], ...]] = ContextVar(
    "scratch_scopes", default=()
)
_prepared_roots: set[str] = set()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="inktrail-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this run's scratch directory, which is deleted on exit."""
    root = f"{_get_scratch_root(spark).rstrip('/')}/{_RUN_FOLDER}"
    if root not in _prepared_roots:
        HadoopFiles(spark).make_temporary_folder(root)
        _prepared_roots.add(root)
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class StagedResult:
    """A materialized intermediate result with its row count and any requested metrics."""

    rows: DataFrame
    count: int
    figures: dict[str, Any]
    _folder: str

    def fits_broadcast(self) -> bool:
        """Return whether the staged files fit within Spark's auto-broadcast join threshold."""
        spark = self.rows.sparkSession
        threshold = (
            spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
        )
        number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
        return HadoopFiles(spark).size(self._folder) <= int(
            number
        ) * 1024 ** " kmgtp".index(unit)

    def discard(self) -> None:
        """Delete the files written by ``stage``. ``rows`` can't be read afterwards."""
        HadoopFiles(self.rows.sparkSession).remove_own(self._folder)


def stage(
    rows: DataFrame,
    session: SparkSession | None = None,
    codec: str = "snappy",
    **metrics: Column,
) -> StagedResult:
    """Write ``rows`` to scratch storage, computing the aggregate ``metrics`` in the same pass.

    The result is read back through ``session``, which defaults to the session of ``rows``. Setting
    ``codec`` to zstd makes long text columns a third smaller.
    """
    spark = session or rows.sparkSession
    staging_dir = HadoopFiles(spark).claim(new_scratch_path(spark, "stage"))
    observation = Observation()
    metric_cols = [metric.alias(name) for name, metric in metrics.items()]
    writer = rows.observe(observation, F.count("*").alias("_rows"), *metric_cols).write
    writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.parquet(staging_dir, compression=codec)
    observed = dict(observation.get)
    staged_df = spark.read.schema(rows.schema).parquet(staging_dir)
    result = StagedResult(staged_df, observed.pop("_rows"), observed, staging_dir)
    if scopes := _scopes.get():
        scopes[-1].append(result)
    return result


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` so that it can be read several times without recomputation."""
    return stage(rows).rows


def materialize_scope_result(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` outside the current ``scratch_scope``, so it survives its cleanup."""
    token = _scopes.set(_scopes.get()[:-1])
    try:
        return materialize(rows)
    finally:
        _scopes.reset(token)


def with_pushdown_barrier(rows: DataFrame) -> DataFrame:
    """Block predicate pushdown, so that downstream filters don't re-evaluate expensive columns.

    Nothing is written: each row passes through a generator, which filters can't be pushed below.
    """
    return rows.selectExpr("inline(array(struct(*)))")


def is_large(rows: DataFrame) -> bool:
    """Return whether the inputs of ``rows`` exceed ``LARGE_INPUT_BYTES``. Triggers no Spark job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return sum(sizes) > LARGE_INPUT_BYTES


def materialize_for_join(rows: DataFrame) -> DataFrame:
    """Materialize a filtered result before joining it to a large table, if its inputs are large.

    The planner can't estimate the filter's selectivity and would shuffle both sides. Once the
    result is materialized, its actual size decides between a broadcast and a shuffle join.
    """
    return materialize(rows) if is_large(rows) else rows


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the results staged inside the block and delete them on exit."""
    staged_results: list[StagedResult] = []
    token = _scopes.set((*_scopes.get(), staged_results))
    try:
        yield
    finally:
        _scopes.reset(token)
        for result in staged_results:
            result.discard()
