"""Business-wide queries on orders, subscribers, sessions and referrals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cellgauge.analytics import influence, orders, referrals, sketches, subscriptions
from cellgauge.operators import sessions
from cellgauge.queries.snapshot import AS_OF, open_snapshot, open_table
from cellgauge.sources.warehouse import Warehouse


def schedule_order_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate boxes, buyers and order value per delivery schedule."""
    return orders.summarize_schedules(open_table(spark, folder, "boxes"))


def cohort_order_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute weekly order retention for each weekly cohort of first-time buyers."""
    return orders.compute_cohort_retention(open_table(spark, folder, "boxes"))


def skipped_week_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of two or more consecutive weeks between a customer's boxes."""
    return orders.find_skipped_weeks(
        open_table(spark, folder, "boxes"), open_table(spark, folder, "status_changes")
    )


def subscription_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Build a history table of each user's active and inactive subscription intervals."""
    return subscriptions.subscription_spells(
        open_table(spark, folder, "status_changes")
    )


def daily_subscriber_base(spark: SparkSession, folder: str) -> DataFrame:
    """Count end-of-day active subscribers, with daily additions and churn."""
    return subscriptions.compute_daily_subscriber_base(
        Warehouse.from_parquet(spark, folder)
    )


def plan_transition_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count transitions between subscription plans across the full web event log."""
    return subscriptions.count_plan_transitions(
        open_table(spark, folder, "track_events")
    )


def cross_device_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each user's events across the web and both apps."""
    return sessions.cross_device_sessions(
        open_table(spark, folder, "track_events"), open_table(spark, folder, "users")
    )


def approx_rolling_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily and trailing 28-day visitors per platform."""
    return sketches.estimate_rolling_visitors(open_table(spark, folder, "track_events"))


def heavy_hitter_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely bot, staff and abusive accounts: those with at least 0.1% of all events, boxes or invites."""
    return sketches.find_heavy_hitters(Warehouse.from_parquet(spark, folder))


def referral_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Count invited addresses and attributed new subscribers per referrer."""
    return referrals.compute_referral_conversion(Warehouse.from_parquet(spark, folder))


def referral_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each subscriber to the root of their referral tree."""
    return referrals.build_referral_trees(Warehouse.from_parquet(spark, folder))


def campaign_referral_spread(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Measure how far referrals spread from each campaign's test members, including spillover into its control."""
    return referrals.compute_referral_spread(*open_snapshot(spark, folder, as_of))


def referral_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank customers by PageRank in the referral graph."""
    return influence.compute_referral_pagerank(Warehouse.from_parquet(spark, folder))
