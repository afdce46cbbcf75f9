"""Sessionize a stream of app events that may contain late arrivals and duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cellgauge.functions.facts import APP_PLATFORMS, invalid_client_time_reason
from cellgauge.operators.sessions import SESSION_GAP_SECONDS, sessionize
from cellgauge.runtime import (
    broadcast_keys,
    materialize_with_aggregates,
    prefilter_by_keys,
)
from cellgauge.sources.schemas import DATE, TIMESTAMP_NTZ, LONG, TEXT, build_schema
from cellgauge.sources.stored import MAX_WRITES, KeyedTable, StoredTable
from cellgauge.streaming.job import StreamingJob, needs_batch

DEVICE_COLUMN = "external_user_id"
EVENT_SCHEMA = build_schema(
    external_user_id=TEXT, message_id=LONG, client_timestamp=TIMESTAMP_NTZ, month=DATE
)
SESSION_SCHEMA = build_schema(
    external_user_id=TEXT,
    session_start=TIMESTAMP_NTZ,
    session_end=TIMESTAMP_NTZ,
    messages=LONG,
)
_SESSION_KEY = [DEVICE_COLUMN, "session_start", "month"]


class AppSessions(StreamingJob):
    """Incrementally maintains `sessions()`, including sessions that are still open.

    Spark's session windows emit a session only after the watermark passes it, which would delay output by a
    month because events can arrive that late. Instead, each batch recomputes its devices' sessions from the
    earliest one it can affect, and deletes those that a late event has extended backwards or merged. Events are
    partitioned by month and sessions by end month, so a batch skips partitions before its earliest session.
    """

    def __init__(self, spark: SparkSession, folder: str, max_writes: int = MAX_WRITES):
        super().__init__(spark, folder)
        self.events = StoredTable(
            spark, f"{folder}/events", EVENT_SCHEMA, "month", max_writes
        )
        self.visits = KeyedTable(
            spark,
            f"{folder}/sessions",
            build_schema(SESSION_SCHEMA, month=DATE),
            _SESSION_KEY,
            "month",
            max_writes,
        )

    def sessions(self) -> DataFrame:
        return self.visits.read().select(*SESSION_SCHEMA.names)

    def prepare(self, events_df: DataFrame) -> DataFrame:
        is_valid = (
            col("platform").isin(*APP_PLATFORMS)
            & col(DEVICE_COLUMN).isNotNull()
            & invalid_client_time_reason().isNull()
        )
        return (
            events_df.filter(is_valid)
            .withColumn("month", _truncate_to_month("client_timestamp"))
            .select(*EVENT_SCHEMA.names)
        )

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        if needs_batch(self.events, batch_no):
            self.events.append(batch_df, batch_no)
        if needs_batch(self.visits, batch_no):
            self.visits.upsert(self._changes(batch_df), batch_no)

    def _changes(self, batch_df: DataFrame) -> DataFrame:
        gap = f"INTERVAL {SESSION_GAP_SECONDS} SECONDS"
        first_event_df, session_lookback = materialize_with_aggregates(
            batch_df.groupBy(DEVICE_COLUMN).agg(
                F.min("client_timestamp").alias("since")
            ),
            "devices",
            month=_truncate_to_month(f"min(since) - {gap}").cast("string"),
        )
        device_keys_df = broadcast_keys(first_event_df.select(DEVICE_COLUMN))
        recent_sessions_df = prefilter_by_keys(
            _read_from_month(self.visits, session_lookback["month"]),
            DEVICE_COLUMN,
            device_keys_df,
        )
        reopened_df = recent_sessions_df.join(first_event_df, DEVICE_COLUMN).filter(
            f"session_end + {gap} >= since"
        )
        starts_df, event_lookback = materialize_with_aggregates(
            reopened_df.select(*_SESSION_KEY).union(
                first_event_df.selectExpr("*", "NULL")
            ),
            "reopened",
            month=_truncate_to_month("min(session_start)").cast("string"),
        )
        sessions_df = sessionize(
            prefilter_by_keys(
                _read_from_month(self.events, event_lookback["month"]),
                DEVICE_COLUMN,
                device_keys_df,
            ),
            DEVICE_COLUMN,
        )
        # A reopened session whose key matches no recomputed session becomes a tombstone.
        return (
            sessions_df.join(
                starts_df.groupBy(DEVICE_COLUMN).agg(
                    F.min("session_start").alias("since")
                ),
                DEVICE_COLUMN,
            )
            .filter("session_start >= since")
            .withColumn("month", _truncate_to_month("session_end"))
            .unionByName(
                starts_df.filter("month IS NOT NULL"), allowMissingColumns=True
            )
            .groupBy(*_SESSION_KEY)
            .agg(
                expr("max(session_end) AS session_end"),
                expr("max(messages) AS messages"),
            )
            .selectExpr("*", "session_end IS NULL AS deleted")
        )


def _truncate_to_month(timestamp_expr: str) -> Column:
    return expr(f"trunc(DATE({timestamp_expr}), 'month')")


def _read_from_month(
    table: StoredTable | KeyedTable, start_month: str | None
) -> DataFrame:
    return table.read(
        [month for month in table.partitions() if start_month and month >= start_month]
    )
