"""Member-level metrics before and during each campaign."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cellgauge.operators import segments
from cellgauge.operators.audience import (
    CELL_KEYS,
    get_campaign_users,
    get_cell_members,
    with_cell_labels,
)
from cellgauge.operators.kpis import MEMBER_METRICS
from cellgauge.operators.metrics import measure_members, find_reached_milestones
from cellgauge.operators.redemption import with_redemption
from cellgauge.operators.settings import PROMO_PERIOD
from cellgauge.queries.snapshot import AS_OF, open_snapshot

log = logging.getLogger(__name__)


def member_baselines(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each member's order history and subscription state just before the campaign started."""
    return _compute_campaign_metrics(
        spark,
        folder,
        as_of,
        "lifetime_boxes",
        "boxes_56d",
        "gov_56d",
        "days_since_last_box",
        "active_before",
    )


def subscription_flags(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Flag whether each member activated, reactivated or canceled in each period."""
    return _compute_period_metrics(
        spark, folder, as_of, "activated", "reactivated", "canceled"
    )


def active_at_end(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return each member's latest status change time and active flag as of the end of each period."""
    return _compute_period_metrics(
        spark, folder, as_of, "last_change_at", "active_at_end"
    )


def box_order_metrics(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate boxes, order value and dessert boxes per member and period."""
    return _compute_period_metrics(
        spark, folder, as_of, "total_boxes_ordered", "gov", "desserts_ordered"
    )


def box_milestone_flags(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Find members who reached an nth-box or delivery-schedule milestone defined in their campaign's template."""
    audiences, campaigns, warehouse = open_snapshot(spark, folder, as_of)
    return find_reached_milestones(
        get_campaign_users(audiences, campaigns), campaigns, warehouse
    )


def first_four_weeks(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Summarize each member's orders in the four calendar weeks from their first delivery in the campaign."""
    return _compute_campaign_metrics(
        spark,
        folder,
        as_of,
        "first_delivery_date",
        "num_boxes_first_4_weeks",
        "ordered_week_4",
    )


def plan_changes(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Flag whether each member upgraded or downgraded their plan in each period."""
    return _compute_period_metrics(spark, folder, as_of, "upgraded", "downgraded")


def gift_card_buyers(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Flag whether each member bought a gift card in each period."""
    return _compute_period_metrics(spark, folder, as_of, "gift_card_purchase")


def app_usage(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Flag whether each member used the iOS or Android app in each period."""
    return _compute_period_metrics(spark, folder, as_of, "used_the_app")


def referrals_sent(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Count the distinct addresses each member invited in each period."""
    return _compute_period_metrics(
        spark, folder, as_of, "num_referrals_sent", "sent_referral"
    )


def offer_redemption(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each member redeemed their cell's offer or mass discount, with the route used to track it."""
    audiences, campaigns, warehouse = open_snapshot(spark, folder)
    redemption_df = with_redemption(
        get_cell_members(audiences, campaigns), campaigns, warehouse
    )
    return with_cell_labels(redemption_df, campaigns, "route").select(
        *CELL_KEYS, "user_id", "route", "offer_redeemed"
    )


def user_metrics(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Compute all report metrics per cell, member and period."""
    audiences, campaigns, warehouse = open_snapshot(spark, folder, as_of)
    metrics_df = measure_members(
        get_cell_members(audiences, campaigns), campaigns, warehouse, MEMBER_METRICS
    )
    return metrics_df.select(*CELL_KEYS, "user_id", "period_name", *MEMBER_METRICS)


def label_responders(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Flag whether each member took their campaign's responder action. Invalid actions are logged."""
    audiences, campaigns, warehouse = open_snapshot(spark, folder, as_of)
    for spec in campaigns.specs.values():
        if spec.rule is None:
            log.error(
                "campaign %r: the responder action %r is not valid",
                spec.campaign,
                spec.responder_action,
            )
    labelled_df = segments.label_responders(
        get_cell_members(audiences, campaigns),
        campaigns,
        warehouse,
        period=PROMO_PERIOD,
    )
    return labelled_df.select(*CELL_KEYS, "user_id", "responder")


def _compute_period_metrics(
    spark: SparkSession, folder: str, as_of: date, *metrics: str
) -> DataFrame:
    audiences, campaigns, warehouse = open_snapshot(spark, folder, as_of)
    metrics_df = measure_members(
        get_campaign_users(audiences, campaigns), campaigns, warehouse, metrics
    )
    return metrics_df.select("campaign", "user_id", "period_name", *metrics)


def _compute_campaign_metrics(
    spark: SparkSession, folder: str, as_of: date, *metrics: str
) -> DataFrame:
    """Compute metrics that do not vary by period, with one row per campaign and user."""
    audiences, campaigns, warehouse = open_snapshot(spark, folder, as_of)
    metrics_df = measure_members(
        get_campaign_users(audiences, campaigns),
        campaigns,
        warehouse,
        metrics,
        PROMO_PERIOD,
    )
    return metrics_df.select("campaign", "user_id", *metrics)
