"""Exactly-once ingestion of the event stream."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    count,
    expr,
    isnotnull,
    isnull,
    struct,
    when,
    xxhash64,
)

from cellgauge.functions.dates import local_day
from cellgauge.functions.facts import invalid_client_time_reason
from cellgauge.runtime import materialize_with_aggregates
from cellgauge.sources.schemas import DATE, TABLE_SCHEMAS, TEXT, build_schema
from cellgauge.sources.stored import MAX_WRITES, StoredTable
from cellgauge.streaming.job import StreamingJob, needs_batch

_EVENT_SCHEMA = TABLE_SCHEMAS["track_events"]
# Deduplication key: rows that match on all of these columns are the same message.
_MESSAGE_COLUMNS = [name for name in _EVENT_SCHEMA.names if name != "received_at"] + [
    "local_day"
]


class EventIngest(StreamingJob):
    """Writes deduplicated messages to `landed`, partitioned by local date, and rows with invalid timestamps to `rejected`.

    Duplicates are detected against the landed table itself, reading only the partitions that a batch touches.
    The job therefore needs no watermark or unbounded state, and never drops a message for being late.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.landed = StoredTable(
            spark,
            f"{folder}/landed",
            build_schema(_EVENT_SCHEMA, local_day=DATE),
            "local_day",
            MAX_WRITES,
        )
        self.rejected = StoredTable(
            spark, f"{folder}/rejected", build_schema(_EVENT_SCHEMA, reason=TEXT)
        )

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        # `landed` is written last, so a batch committed there is fully processed.
        if not needs_batch(self.landed, batch_no):
            return
        validated_df = batch_df.withColumn("reason", invalid_client_time_reason())
        validated_df = validated_df.withColumn(
            "local_day", when(isnull("reason"), local_day("client_timestamp"))
        )
        # Materialize invalid rows and possible duplicates in one pass. A duplicate always has its original's date.
        in_existing_partition = (
            col("local_day").cast("string").isin(self.landed.partitions())
        )
        flagged_df, stats = materialize_with_aggregates(
            validated_df.filter(isnotnull("reason") | in_existing_partition),
            "events",
            days=collect_set("local_day"),
        )
        if needs_batch(self.rejected, batch_no):
            self.rejected.append(flagged_df.filter("reason IS NOT NULL"), batch_no)
        retried_df, stale_days = self._retried(
            flagged_df.filter("reason IS NULL"), list(stats["days"])
        )
        self._land(
            validated_df.filter("reason IS NULL"), retried_df, stale_days, batch_no
        )

    def daily_volume(self) -> DataFrame:
        """Count landed messages per platform and day, and how many of them arrived more than an hour late."""
        late_count = expr(
            "count_if(received_at > client_timestamp + INTERVAL 1 HOUR) AS late_messages"
        )
        return (
            self.landed.read()
            .groupBy("platform", "local_day")
            .agg(count("*").alias("messages"), late_count)
        )

    def _retried(
        self, incoming_df: DataFrame, days: list[date]
    ) -> tuple[DataFrame, list[date]]:
        """Return landed messages that may be duplicated in the batch, and the days where the batch may have an earlier copy.

        Joining on a hash keeps the join narrow. Hash collisions are safe because `_land` compares the full key.
        """
        message_hash = xxhash64(*_MESSAGE_COLUMNS)
        earliest_df = incoming_df.groupBy(message_hash.alias("digest")).agg(
            F.min("received_at").alias("retried_at")
        )
        matched_df = (
            self.landed.read(days)
            .withColumn("digest", message_hash)
            .join(earliest_df, "digest")
        )
        retried_df, stats = materialize_with_aggregates(
            matched_df.dropna(subset=["received_at", "retried_at"]),
            "retries",
            days=expr("collect_set(IF(retried_at < received_at, local_day, NULL))"),
        )
        return retried_df, list(stats["days"])

    def _land(
        self,
        valid_df: DataFrame,
        retried_df: DataFrame,
        stale_days: list[date],
        batch_no: int,
    ) -> None:
        """Write the earliest copy of each message unless its landed copy is retained. Only `stale_days` are rewritten."""
        is_retained = (
            ~col("local_day").cast("string").isin([str(day) for day in stale_days])
        )
        new_df = (
            valid_df.unionByName(
                retried_df.withColumn("stays", is_retained), allowMissingColumns=True
            )
            .groupBy(*_MESSAGE_COLUMNS)
            .agg(
                F.min("received_at").alias("received_at"),
                bool_or("stays").alias("stays"),
            )
            .filter("stays IS NOT TRUE")
        )
        unchanged_df = _pack_message_key(self.landed.read(stale_days)).join(
            _pack_message_key(retried_df), "message", "left_anti"
        )
        self.landed.replace(
            _pack_message_key(new_df)
            .union(unchanged_df)
            .select("message.*", "received_at"),
            stale_days,
            batch_no,
        )


def _pack_message_key(events_df: DataFrame) -> DataFrame:
    """Pack the message columns into one struct join key, since struct comparison treats null fields as equal."""
    return events_df.select(struct(*_MESSAGE_COLUMNS).alias("message"), "received_at")
