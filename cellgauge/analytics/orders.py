"""Business-wide order metrics, used as a baseline for campaign weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, expr, lit, struct

from cellgauge.functions.dates import local_day, week_offset, week_start
from cellgauge.functions.facts import CANCELATION, is_live_box, is_qualifying_box
from cellgauge.operators.skew import with_preceding_aggregate

_SCHEDULE_KEYS = ["delivery_schedule_name", "delivery_schedule_type"]


def summarize_schedules(boxes: DataFrame) -> DataFrame:
    """Aggregate box and cancellation counts per delivery schedule, plus buyers and value for non-canceled boxes."""
    buyer_totals = (
        boxes.withColumn("live", is_live_box())
        .groupBy(*_SCHEDULE_KEYS, expr("IF(live, internal_user_id, NULL) AS buyer"))
        .agg(
            expr("count(*) AS box_rows"),
            expr("count_if(NOT live) AS canceled_rows"),
            expr("bool_or(nth_delivery = 1) AS has_first_box"),
            expr("sum(IF(live, gov, NULL)) AS gov"),
            expr("count_if(live AND dessert_plates > 0) AS dessert_rows"),
        )
    )
    return (
        buyer_totals.unionByName(
            _compute_median_box_values(boxes), allowMissingColumns=True
        )
        .groupBy(*_SCHEDULE_KEYS)
        .agg(
            expr("sum(box_rows) AS box_rows"),
            expr("sum(canceled_rows) AS canceled_rows"),
            expr("count(buyer) AS buyers"),
            expr("count_if(buyer IS NOT NULL AND has_first_box) AS first_box_buyers"),
            expr("CAST(coalesce(sum(gov), 0) AS DECIMAL(28, 2)) AS gov"),
            expr("sum(dessert_rows) AS dessert_rows"),
            expr("max(median_gov) AS median_gov"),
        )
    )


def compute_cohort_retention(boxes: DataFrame) -> DataFrame:
    """Compute the retention triangle: ordering users and order value by first-delivery week and week offset."""
    user_weeks = (
        boxes.filter(is_qualifying_box())
        .groupBy("internal_user_id", week_start("delivery_date").alias("week"))
        .agg(F.sum("gov").alias("gov"))
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("internal_user_id"))
        )
    )
    return (
        user_weeks.groupBy(
            "cohort_week", week_offset("cohort_week", "week").alias("week_offset")
        )
        .agg(
            expr("count(*) AS ordering_users"),
            expr("CAST(coalesce(sum(gov), 0) AS DECIMAL(28, 2)) AS gov"),
        )
        .withColumn(
            "cohort_users",
            F.max("ordering_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", expr("ordering_users / cohort_users"))
        .select(
            "cohort_week",
            "week_offset",
            "cohort_users",
            "ordering_users",
            "retention",
            "gov",
        )
    )


def find_skipped_weeks(
    boxes: DataFrame, status_changes: DataFrame, min_weeks: int = 2
) -> DataFrame:
    """Find gaps of at least `min_weeks` between a user's consecutive orders, flagging those with a cancellation."""
    order_events = boxes.filter(is_qualifying_box()).selectExpr(
        "internal_user_id AS user_id", "delivery_date AS day", "true AS is_box"
    )
    cancel_events = status_changes.filter(col("change_type") == CANCELATION).select(
        "user_id", local_day("created_at"), lit(False)
    )
    events_by_day = order_events.union(cancel_events.dropna()).groupBy("user_id", "day")
    window_prefix = (
        "PARTITION BY user_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND"
    )
    return (
        events_by_day.agg(
            expr("bool_or(is_box) AS ordered"), expr("bool_or(NOT is_box) AS canceled")
        )
        .selectExpr(
            "*",
            f"max(IF(ordered, day, NULL)) OVER ({window_prefix} 1 PRECEDING) AS last_order",
            f"max(IF(canceled, day, NULL)) OVER ({window_prefix} CURRENT ROW) AS last_cancelation",
        )
        .filter("ordered")
        .select(
            "user_id",
            date_add(week_start("last_order"), 7).alias("first_skipped_week"),
            (week_offset("last_order", "day") - 1).alias("skipped_weeks"),
            expr("coalesce(last_cancelation >= last_order, false) AS canceled_between"),
        )
        .filter(col("skipped_weeks") >= min_weeks)
    )


def _compute_median_box_values(boxes: DataFrame) -> DataFrame:
    """Compute the exact lower median value of non-canceled boxes per schedule, using a cumulative histogram."""
    histogram = (
        boxes.filter(is_live_box() & col("gov").isNotNull())
        .groupBy(struct(*_SCHEDULE_KEYS).alias("schedule"), "gov")
        .count()
    )
    cumulative_counts = with_preceding_aggregate(
        histogram,
        "cheaper",
        F.sum,
        col("count"),
        keys=["schedule"],
        block=expr("floor(gov / 100)"),
        order=["gov"],
    )
    return (
        cumulative_counts.join(
            histogram.groupBy("schedule").agg(F.sum("count").alias("priced")),
            "schedule",
        )
        .filter(
            "2 * coalesce(cheaper, 0) < priced AND priced <= 2 * (coalesce(cheaper, 0) + count)"
        )
        .selectExpr("schedule.*", "gov AS median_gov")
    )
