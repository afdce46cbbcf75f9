"""Subscription analytics: active and inactive spells, daily subscriber counts and plan transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, expr, when

from cellgauge.functions.dates import to_time_bucket
from cellgauge.functions.facts import (
    PLAN_KEYS,
    is_active_after_changes,
    plan_size_delta,
)
from cellgauge.operators.ledgers import (
    LedgerScope,
    parse_plan_change_events,
    status_ledger,
)
from cellgauge.sources.warehouse import Warehouse


def subscription_spells(
    status_changes: DataFrame, block_seconds: int = 3600
) -> DataFrame:
    """Return one row per spell (a contiguous active or inactive interval), numbered from 1 for each user.

    To limit skew, each user's log is split into time blocks so that no task sorts a hot key's full history.
    A block's interior runs are already complete spells. Only its first and last runs go through the per-user
    window, where they are merged across blocks and numbered. Interior runs are numbered relative to the first.
    """
    runs = _find_runs_within_blocks(status_changes, block_seconds)
    user_window = "OVER (PARTITION BY user_id ORDER BY valid_from)"
    spell_increment = f"IF(run_no = 1, INT(NOT is_active <=> lag(is_active) {user_window}), run_no - 1)"
    boundary_runs = (
        runs.filter("run_no = 1 OR next_run_from IS NULL")
        .selectExpr(
            "*",
            f"{spell_increment} AS begun",
            f"coalesce(next_run_from, lead(valid_from) {user_window}) AS valid_to",
        )
        .selectExpr("*", f"INT(sum(begun) {user_window}) AS spell_no")
    )
    boundary_spells = boundary_runs.groupBy("user_id", "spell_no", "is_active").agg(
        expr("min(valid_from) AS valid_from"),
        expr("max_by(valid_to, valid_from) AS valid_to"),
        expr("sum(instants) AS instants"),
    )
    interior_spells = (
        runs.filter("run_no > 1 AND next_run_from IS NOT NULL")
        .join(
            boundary_runs.filter("run_no = 1").select("user_id", "block", "spell_no"),
            ["user_id", "block"],
        )
        .selectExpr(
            "user_id",
            "INT(spell_no + run_no - 1)",
            "is_active",
            "valid_from",
            "next_run_from",
            "instants",
        )
    )
    return boundary_spells.union(interior_spells)


def compute_daily_subscriber_base(warehouse: Warehouse) -> DataFrame:
    """Count end-of-day active users, activations, reactivations and cancelations for every day the log spans."""
    was_active = "lag(ends_active, 1, false) OVER (PARTITION BY user_id ORDER BY day)"
    change_columns = ("activations", "reactivations", "cancelations", "net_change")
    daily_changes = (
        status_ledger(warehouse, LedgerScope())
        .selectExpr("*", f"INT(ends_active) - INT({was_active}) AS step")
        .groupBy("day")
        .agg(
            count_if("has_activation"),
            count_if("has_reactivation"),
            count_if("has_cancelation"),
            F.sum("step"),
        )
        .toDF("day", *change_columns)
    )
    # There is now at most one row per calendar day, so an unpartitioned window is safe at any scale.
    return (
        daily_changes.selectExpr(
            "*",
            "sum(net_change) OVER (ORDER BY day) AS active_users",
            "coalesce(date_sub(lead(day) OVER (ORDER BY day), 1), day) AS quiet_until",
        )
        .selectExpr("*", "explode(sequence(day, quiet_until)) AS calendar_day")
        .selectExpr(
            "calendar_day",
            "active_users",
            *(
                f"IF(calendar_day = day, {name}, 0) AS {name}"
                for name in change_columns
            ),
        )
    )


def count_plan_transitions(events: DataFrame) -> DataFrame:
    """Count distinct messages and users for each pair of old and new plans."""
    size_delta = plan_size_delta()
    direction = (
        when(size_delta > 0, "upgrade")
        .when(size_delta < 0, "downgrade")
        .otherwise("same")
    )
    return (
        parse_plan_change_events(events)
        .groupBy(*PLAN_KEYS, direction.alias("direction"))
        .agg(
            count_distinct("message_id").alias("messages"),
            count_distinct("user_id").alias("distinct_users"),
        )
    )


def _find_runs_within_blocks(
    status_changes: DataFrame, block_seconds: int
) -> DataFrame:
    block_window = "OVER (PARTITION BY user_id, block ORDER BY created_at)"
    return (
        status_changes.filter("user_id IS NOT NULL AND created_at IS NOT NULL")
        .groupBy("user_id", "created_at")
        .agg(is_active_after_changes().alias("is_active"))
        .withColumn("block", to_time_bucket("created_at", block_seconds))
        .selectExpr(
            "*", f"INT(NOT is_active <=> lag(is_active) {block_window}) AS opens_run"
        )
        .selectExpr("*", f"sum(opens_run) {block_window} AS run_no")
        .groupBy("user_id", "block", "run_no", "is_active")
        .agg(F.min("created_at").alias("valid_from"), count("*").alias("instants"))
        .selectExpr(
            "*",
            "lead(valid_from) OVER (PARTITION BY user_id, block ORDER BY run_no) AS next_run_from",
        )
    )
