"""Maintain each user's current subscription state from a stream of status changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellgauge.functions.facts import (
    ACTIVATION,
    CANCELATION,
    status_change_time,
    is_active_after_changes,
)
from cellgauge.sources.schemas import BOOLEAN, TIMESTAMP_NTZ, LONG, build_schema
from cellgauge.sources.stored import KeyedTable
from cellgauge.streaming.job import StreamingJob, drain_batch, needs_batch

STATE_SCHEMA = build_schema(
    user_id=LONG,
    is_active=BOOLEAN,
    last_change_at=TIMESTAMP_NTZ,
    first_activated_at=TIMESTAMP_NTZ,
    last_canceled_at=TIMESTAMP_NTZ,
)


class SubscriptionState(StreamingJob):
    """Upserts the state of each user with a status change into `states`.

    A user's state consists of four min/max timestamps, so it does not depend on arrival order. These are
    partially aggregated before the shuffle, and the state size per user is constant, even for hot keys.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.states = KeyedTable(spark, f"{folder}/states", STATE_SCHEMA, ["user_id"])

    def prepare(self, status_changes_df: DataFrame) -> DataFrame:
        return (
            status_changes_df.filter("user_id IS NOT NULL AND created_at IS NOT NULL")
            .groupBy("user_id")
            .agg(
                is_active_after_changes().alias("is_active"),
                F.max("created_at").alias("last_change_at"),
                F.min(status_change_time(ACTIVATION)).alias("first_activated_at"),
                F.max(status_change_time(CANCELATION)).alias("last_canceled_at"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if needs_batch(self.states, batch_id):
            self.states.upsert(batch_df, batch_id)
        else:
            drain_batch(batch_df)
