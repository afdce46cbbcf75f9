"""Sessionization of event logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr

from cellgauge.functions.dates import to_time_bucket
from cellgauge.functions.facts import APP_PLATFORMS, CHECKOUT_STARTED, WEB
from cellgauge.operators.skew import salted_lookup

SESSION_GAP_SECONDS = 30 * 60


def sessionize(
    events: DataFrame,
    visitor_column: str,
    gap_seconds: int = SESSION_GAP_SECONDS,
    **flags: Column,
) -> DataFrame:
    """Return one row per session: the visitor, `session_start`, `session_end`, distinct `messages`, and each flag.

    A session ends after more than `gap_seconds` of inactivity. A flag is true if it is true for any event.
    Events in the same `gap_seconds` time bucket always share a session, so they are pre-aggregated by bucket.
    The size of a visitor's window partition then depends on the time range rather than on event volume. Each
    message is counted only in its first bucket within the session, so the distinct count reduces to a sum.
    """
    flag_aggs = [bool_or(name).alias(name) for name in flags]
    time_range_aggs = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
    ]
    bucketed_events = events.filter("client_timestamp IS NOT NULL").select(
        visitor_column,
        "message_id",
        to_time_bucket("client_timestamp", gap_seconds).alias("slot"),
        col("client_timestamp").alias("session_start"),
        col("client_timestamp").alias("session_end"),
        *(flag.alias(name) for name, flag in flags.items()),
    )
    buckets = (
        bucketed_events.groupBy(visitor_column, "message_id", "slot")
        .agg(*time_range_aggs, *flag_aggs)
        .selectExpr(
            "*",
            f"lag(slot) OVER (PARTITION BY {visitor_column}, message_id ORDER BY slot) AS seen_in_slot",
        )
        .groupBy(visitor_column, "slot", "seen_in_slot")
        .agg(count("message_id").alias("messages"), *time_range_aggs, *flag_aggs)
    )
    window_prefix = f"PARTITION BY {visitor_column} ORDER BY session_start, seen_in_slot ROWS BETWEEN UNBOUNDED PRECEDING AND"
    is_same_session = f"session_start <= max(session_end) OVER ({window_prefix} 1 PRECEDING) + INTERVAL {gap_seconds} SECONDS"
    return (
        buckets.selectExpr("*", f"IF({is_same_session}, NULL, slot) AS opening_slot")
        .selectExpr(
            "*", f"max(opening_slot) OVER ({window_prefix} CURRENT ROW) AS first_slot"
        )
        .groupBy(visitor_column, "first_slot")
        .agg(
            *time_range_aggs,
            expr("sum(IF(seen_in_slot >= first_slot, 0, messages)) AS messages"),
            *flag_aggs,
        )
        .drop("first_slot")
    )


def cross_device_sessions(events: DataFrame, users: DataFrame) -> DataFrame:
    """Sessionize each user's web and app events together. A shared external ID resolves to the lowest user ID."""
    users_by_external_id = users.filter("external_id IS NOT NULL").groupBy(
        col("external_id").alias("external_user_id")
    )
    id_mapping = users_by_external_id.agg(F.min("internal_user_id").alias("user_id"))
    event_columns = ("message_id", "platform", "event", "client_timestamp")
    app_events = events.filter(
        col("platform").isin(*APP_PLATFORMS) & col("external_user_id").isNotNull()
    )
    resolved_app_events = salted_lookup(
        app_events.select("external_user_id", *event_columns),
        id_mapping,
        ["external_user_id"],
    )
    web_events = events.filter(col("platform") == WEB)
    user_events = (
        web_events.select("user_id", *event_columns)
        .union(resolved_app_events.select("user_id", *event_columns))
        .filter("user_id IS NOT NULL")
    )

    platform_flags = {
        f"on_{platform}": col("platform") == platform
        for platform in (WEB, *APP_PLATFORMS)
    }
    sessions = sessionize(
        user_events,
        "user_id",
        reached_checkout=col("event").eqNullSafe(CHECKOUT_STARTED),
        **platform_flags,
    )
    platform_count_expr = " + ".join(f"INT({flag})" for flag in platform_flags)
    return sessions.selectExpr(
        "user_id",
        "session_start",
        "session_end",
        "messages",
        f"{platform_count_expr} AS platforms",
        "reached_checkout",
    )
