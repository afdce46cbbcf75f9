"""Referral analytics: invite conversion, referral trees and campaign reach.

An invite matches every account with its email address. One email can have many owners and many inviters,
so this module avoids a many-to-many join between invites and accounts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    expr,
)

from cellgauge.functions.dates import local_day, to_time_bucket
from cellgauge.functions.facts import ACTIVATION
from cellgauge.operators.audience import get_cell_members
from cellgauge.operators.campaigns import Campaigns
from cellgauge.operators.graphs import breadth_first_search, compute_forest_stats
from cellgauge.operators.identity import build_account_lookup
from cellgauge.operators.skew import salted_lookup, with_preceding_aggregate
from cellgauge.runtime import (
    MAX_SMALL_BYTES,
    MAX_SMALL_ROWS,
    materialize,
    materialize_with_aggregates,
    total_text_bytes,
)
from cellgauge.sources.warehouse import Warehouse


def get_referral_invites(warehouse: Warehouse) -> DataFrame:
    return warehouse["referral_invites"].selectExpr(
        "referrer_internal_user_id AS referrer_id", "sent_to_email AS email", "sent_at"
    )


def compute_referral_conversion(
    warehouse: Warehouse, within_hours: int = 720
) -> DataFrame:
    """Compute invited emails, converted users and mean hours from invite to activation for each referrer.

    A conversion is attributed to the earliest invite from another user in the `within_hours` before activation.
    It is found with an as-of lookup on a per-email timeline of invites and attribution window start times.
    """
    invites = get_referral_invites(warehouse).dropna()
    invite_events = invites.distinct().selectExpr(
        "email", "sent_at AS at", "struct(sent_at, referrer_id) AS invite"
    )
    subscribers = build_account_lookup(warehouse["users"], "email").join(
        _get_first_activations(warehouse), "user_id"
    )
    window_starts = subscribers.selectExpr(
        "*", f"activated_at - INTERVAL {within_hours} HOURS AS at"
    )
    timeline = invite_events.unionByName(window_starts, allowMissingColumns=True)

    def with_next_invite(df: DataFrame, output_col: str, invite: Column) -> DataFrame:
        desc_order = [desc("at"), desc_nulls_last("invite")]
        return with_preceding_aggregate(
            df,
            output_col,
            F.min,
            invite,
            keys=["email"],
            block=-to_time_bucket("at", 3600),
            order=desc_order,
        )

    # If the next invite is a self-referral, attribute the conversion to the next invite from a different referrer.
    timeline_with_next = materialize(
        with_next_invite(timeline, "next", col("invite")).dropna(subset="next"),
        "invites",
    )
    next_if_referrer_differs = expr(
        "IF(next.referrer_id <> invite.referrer_id, next, NULL)"
    )
    conversions = (
        with_next_invite(timeline_with_next, "next_other", next_if_referrer_differs)
        .selectExpr(
            "user_id",
            "activated_at",
            "IF(next.referrer_id = user_id, next_other, next) AS invite",
        )
        .filter("invite.sent_at <= activated_at")
        .groupBy("user_id", "activated_at")
        .agg(F.min("invite").alias("invite"))
        .selectExpr(
            "invite.referrer_id",
            "DOUBLE(CAST(activated_at - invite.sent_at AS DECIMAL(18, 6))) / 3600 AS hours",
        )
    )
    return (
        invites.select("referrer_id", "email")
        .distinct()
        .unionByName(conversions, allowMissingColumns=True)
        .groupBy("referrer_id")
        .agg(
            count("email").alias("invited_addresses"),
            count("hours").alias("converted_users"),
            avg("hours").alias("mean_hours_to_activate"),
        )
    )


def build_referral_trees(warehouse: Warehouse) -> DataFrame:
    """Return each subscriber's referrer, tree root, depth and descendant count.

    The referrer is the sender of the earliest invite sent at or before the user's activation, considering
    only senders who activated before the user.
    """
    activations = materialize(_get_first_activations(warehouse), "activations")
    # An invite becomes eligible once it has been sent, and strictly after its sender's activation.
    eligible_invites = (
        get_referral_invites(warehouse)
        .dropna()
        .groupBy("email", "referrer_id")
        .agg(F.min("sent_at").alias("sent_at"))
        .join(activations.withColumnRenamed("user_id", "referrer_id"), "referrer_id")
        .selectExpr(
            "email",
            "greatest(sent_at, activated_at + INTERVAL 1 MICROSECOND) AS at",
            "struct(sent_at, referrer_id) AS invite",
        )
    )
    subscribers = build_account_lookup(warehouse["users"], "email").join(
        activations, "user_id"
    )
    timeline = eligible_invites.unionByName(
        subscribers.withColumnRenamed("activated_at", "at"), allowMissingColumns=True
    )
    sort_order = ["at", asc_nulls_last("invite")]
    candidates = with_preceding_aggregate(
        timeline,
        "earliest",
        F.min,
        col("invite"),
        keys=["email"],
        block=to_time_bucket("at", 3600),
        order=sort_order,
    )
    parents = (
        activations.select("user_id")
        .unionByName(
            candidates.select("user_id", "earliest").dropna(), allowMissingColumns=True
        )
        .groupBy(col("user_id").alias("node"))
        .agg(F.min("earliest")["referrer_id"].alias("parent"))
    )
    return compute_forest_stats(parents).toDF(
        "user_id", "referrer_id", "root_id", "depth", "descendants"
    )


def compute_referral_spread(
    audiences: DataFrame, campaigns: Campaigns, warehouse: Warehouse
) -> DataFrame:
    """Count users reached, and control members among them, per campaign and invite hop from its test members.

    Only invites sent between the campaign's start and the end of its last period are followed. The breadth-first
    search runs over emails, so an email with many owners is expanded once rather than once per invite.
    """
    owners = materialize(
        build_account_lookup(warehouse["users"], "email"), "address-owners"
    )
    invites = materialize(
        get_referral_invites(warehouse)
        .filter(campaigns.span().may_hold("sent_at") & col("email").isNotNull())
        .select(
            col("referrer_id").alias("user_id"),
            "email",
            local_day("sent_at").alias("day"),
        )
        .distinct(),
        "invites",
    )

    def get_invited_emails(users: DataFrame) -> DataFrame:
        sent_invites = _join_frontier(
            invites, users.select("user_id", "campaign").distinct(), "user_id"
        )
        campaign_invites = sent_invites.join(campaigns.calendar, "campaign").filter(
            "day BETWEEN start_date AND last_end_date"
        )
        return campaign_invites.select("email", "campaign")

    members = get_cell_members(audiences, campaigns, "test_group").join(
        campaigns.calendar, "campaign", "left_semi"
    )
    reached_emails = breadth_first_search(
        get_invited_emails(members.filter("test_group = 'Test'")),
        lambda frontier: get_invited_emails(_join_frontier(owners, frontier, "email")),
    )
    invited_users = _join_frontier(owners, reached_emails, "email")
    invited_users = invited_users.selectExpr(
        "user_id", "campaign", "hop + 1 AS hop", "false AS held_out"
    )
    audience_users = members.selectExpr(
        "user_id",
        "campaign",
        "IF(test_group = 'Test', 0, NULL)",
        "test_group = 'Control'",
    )
    return (
        invited_users.union(audience_users)
        .groupBy("user_id", "campaign")
        .agg(F.min("hop").alias("hop"), bool_or("held_out").alias("held_out"))
        .filter("hop IS NOT NULL")
        .groupBy("campaign", "hop")
        .agg(
            count("*").alias("users_reached"),
            count_if("held_out").alias("control_members"),
        )
    )


def _join_frontier(df: DataFrame, frontier: DataFrame, join_key: str) -> DataFrame:
    """Join a large table to a frontier, broadcasting a small frontier to avoid a shuffle and salting otherwise."""
    frontier, stats = materialize_with_aggregates(
        frontier, "frontier", rows=count("*"), size=total_text_bytes()
    )
    if stats["rows"] <= MAX_SMALL_ROWS and stats["size"] <= MAX_SMALL_BYTES:
        return df.join(broadcast(frontier), join_key)
    return salted_lookup(df, frontier, [join_key])


def _get_first_activations(warehouse: Warehouse) -> DataFrame:
    activations = (
        warehouse["status_changes"]
        .filter(col("change_type") == ACTIVATION)
        .select("user_id", "created_at")
    )
    return (
        activations.dropna()
        .groupBy("user_id")
        .agg(F.min("created_at").alias("activated_at"))
    )
