"""Base class and helpers for checkpointed streaming jobs with idempotent micro-batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cellgauge.runtime import scratch_scope
from cellgauge.sources.stored import KeyedTable, StoredTable


def needs_batch(table: StoredTable | KeyedTable, batch_no: int) -> bool:
    """Return True unless the table has already committed this batch, as when Spark replays it after a restart."""
    last_committed = table.version().progress
    return last_committed is None or last_committed < batch_no


def drain_batch(batch_df: DataFrame) -> None:
    """Write a replayed batch of a stateful query to the noop sink so that its state still advances."""
    batch_df.write.format("noop").mode("append").save()


class StreamingJob(ABC):
    """Base class for streaming jobs that store their tables and checkpoint under one shared `folder`.

    Each table commits the batch number atomically with that batch's rows, so a job can be stopped at any
    point and restarted on the same folder without losing or duplicating rows.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, *streams: DataFrame, **trigger_options: object) -> StreamingQuery:
        """Start the query. Keyword arguments are passed to `DataStreamWriter.trigger`, e.g. `processingTime="5 minutes"`."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._run_batch)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return (
            writer.trigger(**trigger_options) if trigger_options else writer
        ).start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data in micro-batches, then stop."""
        self.start(*streams, availableNow=True).awaitTermination()

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `apply`."""
        (stream_df,) = streams
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        """Update the job's tables with one micro-batch of the prepared stream."""

    def _run_batch(self, batch_df: DataFrame, batch_no: int) -> None:
        with scratch_scope():
            self.apply(batch_df, batch_no)
