"""Audience selection and holdout assignment for new campaigns."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, lit, shiftright, xxhash64

from cellgauge.functions.dates import DateBounds, day_literal, local_day
from cellgauge.functions.facts import (
    CANCELATION,
    status_change_time,
    is_active_after_changes,
)
from cellgauge.operators.audience import filter_valid_audience_rows
from cellgauge.operators.campaigns import Campaigns
from cellgauge.operators.identity import get_known_user_ids
from cellgauge.operators.ledgers import LedgerScope, delivery_ledger
from cellgauge.operators.skew import with_preceding_aggregate
from cellgauge.runtime import broadcast_if_small, materialize
from cellgauge.sources.warehouse import Warehouse

# Minimum number of delivery days for each order-history stratum.
STRATUM_MIN_BOXES = {"16+": 16, "4-15": 4, "1-3": 1, "0": 0}


def find_winback_candidates(
    audiences: DataFrame,
    campaigns: Campaigns,
    warehouse: Warehouse,
    lapsed_days: tuple[int, int] = (30, 365),
    min_boxes: int = 2,
    cooldown_days: int = 30,
) -> DataFrame:
    """Find past buyers with an email who canceled `lapsed_days` ago and are still inactive on `campaigns.as_of`.

    Members of campaigns that started less than `cooldown_days` ago, or have not started yet, are excluded.
    """
    as_of = campaigns.as_of
    history_bounds = DateBounds(last=as_of)
    lapsed_users = (
        warehouse["status_changes"]
        .filter(
            history_bounds.may_hold("created_at")
            & (local_day("created_at") <= day_literal(as_of))
        )
        .groupBy("user_id")
        .agg(
            local_day("max(created_at)").alias("canceled_on"),
            (
                (F.max(status_change_time(CANCELATION)) == F.max("created_at"))
                & ~is_active_after_changes()
            ).alias("is_away"),
        )
        .filter(
            col("is_away")
            & datediff(day_literal(as_of), "canceled_on").between(*lapsed_days)
        )
    )
    buyers = _count_lifetime_boxes(warehouse, history_bounds).filter(
        col("lifetime_boxes") >= min_boxes
    )
    emails_by_user = (
        warehouse["users"]
        .filter("trim(email) <> ''")
        .groupBy(col("internal_user_id").alias("user_id"))
    )
    recent_campaigns = campaigns.calendar.filter(
        col("start_date") > day_literal(as_of - timedelta(days=cooldown_days))
    )
    contacted_users = (
        filter_valid_audience_rows(audiences, campaigns)
        .join(recent_campaigns, "campaign", "left_semi")
        .select("user_id")
        .distinct()
    )
    return (
        lapsed_users.join(buyers, "user_id")
        .join(emails_by_user.agg(F.min("email").alias("email")), "user_id")
        .join(contacted_users, "user_id", "left_anti")
        .select("user_id", "email", "canceled_on", "lifetime_boxes")
    )


def assign_stratified_holdout(
    warehouse: Warehouse, seed: int, holdout_percent: int = 10
) -> DataFrame:
    """Assign every user to `Test` or `Control`, holding out exactly `holdout_percent` (rounded down) of each stratum.

    The users with the lowest seeded hashes form the holdout, so the split is deterministic for a given seed.
    """
    stratum_cases = " ".join(
        f"WHEN coalesce(lifetime_boxes, 0) >= {min_boxes} THEN '{name}'"
        for name, min_boxes in STRATUM_MIN_BOXES.items()
    )
    users = materialize(
        get_known_user_ids(warehouse["users"])
        .join(_count_lifetime_boxes(warehouse, DateBounds()), "user_id", "left")
        .selectExpr("user_id", f"CASE {stratum_cases} END AS stratum"),
        "strata",
    ).withColumn("draw", xxhash64(lit(seed).cast("long"), "user_id"))
    quotas = users.groupBy("stratum").agg(
        expr(f"count(*) * {holdout_percent} DIV 100 AS quota")
    )
    ranked_users = with_preceding_aggregate(
        users,
        "drawn_before",
        F.sum,
        lit(1),
        keys=["stratum"],
        block=shiftright("draw", 52),
        order=["draw", "user_id"],
    )
    return ranked_users.join(broadcast_if_small(quotas), "stratum").selectExpr(
        "user_id",
        "stratum",
        "IF(coalesce(drawn_before, 0) < quota, 'Control', 'Test') AS test_group",
    )


def _count_lifetime_boxes(warehouse: Warehouse, bounds: DateBounds) -> DataFrame:
    return (
        delivery_ledger(warehouse, LedgerScope(bounds))
        .groupBy("user_id")
        .agg(count("*").alias("lifetime_boxes"))
    )
