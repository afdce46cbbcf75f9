"""Streaming jobs, run by replaying the snapshot's tables in arrival order."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cellgauge.queries.snapshot import AS_OF, open_snapshot, open_table
from cellgauge.runtime import create_scratch_folder, scratch_scope
from cellgauge.sources.templates import read_templates
from cellgauge.streaming.app_sessions import AppSessions
from cellgauge.streaming.campaign_totals import CampaignEngagement, CampaignOrders
from cellgauge.streaming.events import EventIngest
from cellgauge.streaming.redemptions import RedemptionOrders
from cellgauge.streaming.replay import replay_as_stream
from cellgauge.streaming.send_lists import SendListIntake
from cellgauge.streaming.subscriptions import SubscriptionState


def stream_send_list_intake(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest send lists as they arrive, and return a summary per cell."""
    files_df = open_table(spark, folder, "campaign_files")
    job = SendListIntake(
        spark, create_scratch_folder(spark, "intake"), read_templates(files_df)
    )
    with scratch_scope():
        job.catch_up(replay_as_stream(files_df, "modified_at"))
    return job.summary()


def stream_event_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest events, deduplicating upstream retries, and count messages per platform and day."""
    job = EventIngest(spark, create_scratch_folder(spark, "ingest"))
    with scratch_scope():
        job.catch_up(
            replay_as_stream(open_table(spark, folder, "track_events"), "received_at")
        )
    return job.daily_volume()


def stream_subscription_state(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each user's current subscription state from the stream of status changes."""
    job = SubscriptionState(spark, create_scratch_folder(spark, "states"))
    with scratch_scope():
        job.catch_up(
            replay_as_stream(open_table(spark, folder, "status_changes"), "loaded_at")
        )
    return job.states.read()


def stream_campaign_orders(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Incrementally aggregate each cell's buyers, boxes and order value from the box stream."""
    _, campaigns, warehouse = open_snapshot(spark, folder, as_of)
    job = CampaignOrders(create_scratch_folder(spark, "orders"), campaigns, warehouse)
    with scratch_scope():
        job.catch_up(replay_as_stream(warehouse["boxes"], "loaded_at"))
    return job.totals.read()


def stream_campaign_engagement(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Incrementally aggregate each cell's upgrade, downgrade and app usage counts from the event stream."""
    _, campaigns, warehouse = open_snapshot(spark, folder, as_of)
    job = CampaignEngagement(
        create_scratch_folder(spark, "engagement"), campaigns, warehouse
    )
    with scratch_scope():
        job.catch_up(replay_as_stream(warehouse["track_events"], "received_at"))
    return job.totals.read()


def stream_redemption_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Join the offer redemption and box streams, matching each redemption to boxes in the following two weeks."""
    job = RedemptionOrders(spark, create_scratch_folder(spark, "redemptions"))
    offers_df = open_table(spark, folder, "offers")
    boxes_df = open_table(spark, folder, "boxes")
    with scratch_scope():
        job.catch_up(
            replay_as_stream(offers_df, "offer_redeemed_at"),
            replay_as_stream(boxes_df, "loaded_at"),
        )
    return job.matches.read()


def stream_app_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally sessionize app events, handling late-arriving and duplicate events."""
    job = AppSessions(spark, create_scratch_folder(spark, "sessions"))
    with scratch_scope():
        job.catch_up(
            replay_as_stream(open_table(spark, folder, "track_events"), "received_at")
        )
    return job.sessions()
