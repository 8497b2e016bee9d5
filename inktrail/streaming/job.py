"""Base class for streaming jobs with checkpointing and idempotent writes.

On restart Spark replays the unfinished batch. No job sets a watermark, because every row must be
processed no matter how late it arrives.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from inktrail.scratch import scratch_scope, stage
from inktrail.streaming.sinks import DailyTable, KeyedTable


class StreamJob(ABC):
    """A streaming job that writes tables under ``folder`` and resumes from the checkpoint there."""

    output_mode = "append"
    table: DailyTable | KeyedTable

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the job's streaming DataFrame from its input streams."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables. Must be idempotent."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``, or with ``availableNow`` by default."""
        writer = self.transform(*streams).writeStream.outputMode(self.output_mode)
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return writer.foreachBatch(self._on_batch).trigger(**trigger).start()

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run, and return the stored result."""
        self.start(*streams).awaitTermination()
        return self.read()

    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""
        return self.table.read()

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Staging materializes the batch once and moves it to a session with adaptive execution.
        with scratch_scope():
            staged = stage(batch, self.spark)
            if staged.count:
                self.apply(staged.rows, batch_id)
