"""Campaign result breakdowns: label rollups, top spenders, response curves, attribution, funnels and survival."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    desc,
    expr,
    product,
    row_number,
    sort_array,
    struct,
)

from cellgauge.functions.dates import DateBounds, day_literal, local_day
from cellgauge.functions.facts import (
    ACTIVATION,
    CANCELATION,
    REACTIVATION,
    status_change_time,
)
from cellgauge.operators.audience import CELL_KEYS, get_cell_members
from cellgauge.operators.campaigns import Campaigns
from cellgauge.operators.ledgers import LedgerScope, delivery_ledger
from cellgauge.operators.metrics import compute_metrics, measure_members
from cellgauge.operators.segments import total_of
from cellgauge.operators.settings import PROMO_PERIOD
from cellgauge.runtime import by_user, materialize
from cellgauge.sources.warehouse import Warehouse

ROLLUP_LABELS = ("test_group", "segment_group", "offer_group")


def rollup_by_labels(
    audiences: DataFrame, campaigns: Campaigns, warehouse: Warehouse
) -> DataFrame:
    """Aggregate promo-period results for every subset of `ROLLUP_LABELS`, counting each user once per group.

    Users with the same cell labels are pre-aggregated, so only their totals are exploded into the grouping sets.
    """
    user_cells = (
        get_cell_members(audiences, campaigns, *ROLLUP_LABELS)
        .transform(by_user)
        .groupBy("campaign", "user_id")
        .agg(sort_array(collect_set(struct(*ROLLUP_LABELS))).alias("cells"))
    )
    sum_aggs = (total_of("total_boxes_ordered"), total_of("gov"))
    cell_set_totals = (
        measure_members(
            user_cells,
            campaigns,
            warehouse,
            ["total_boxes_ordered", "gov"],
            PROMO_PERIOD,
        )
        .groupBy("campaign", "cells")
        .agg(
            expr("count(*) AS members"),
            expr("count_if(total_boxes_ordered > 0) AS buyers"),
            *sum_aggs,
        )
    )

    def build_group_expr(subset: tuple[str, ...]) -> str:
        label_exprs = (
            f"{f'cell.{label}' if label in subset else 'STRING(NULL)'} AS {label}"
            for label in ROLLUP_LABELS
        )
        return f"struct('{','.join(subset) or 'all'}' AS grouped_by, {', '.join(label_exprs)})"

    grouping_sets = [
        subset
        for size in range(len(ROLLUP_LABELS) + 1)
        for subset in combinations(ROLLUP_LABELS, size)
    ]
    groups_expr = f"array_distinct(flatten(transform(cells, cell -> array({', '.join(map(build_group_expr, grouping_sets))}))))"
    return (
        cell_set_totals.selectExpr("*", f"inline({groups_expr})")
        .groupBy("campaign", "grouped_by", *ROLLUP_LABELS)
        .agg(expr("sum(members) AS members"), expr("sum(buyers) AS buyers"), *sum_aggs)
    )


def get_top_spenders(
    audiences: DataFrame, campaigns: Campaigns, warehouse: Warehouse, top_n: int = 10
) -> DataFrame:
    """Return the top promo-period spenders in each cell, with their share of the cell's total positive spend.

    Spark applies the rank limit within each partition before the shuffle, avoiding a full sort of large cells.
    """
    member_metrics = measure_members(
        get_cell_members(audiences, campaigns),
        campaigns,
        warehouse,
        ["gov"],
        PROMO_PERIOD,
    )
    spenders = materialize(
        member_metrics.filter("gov > 0").select(*CELL_KEYS, "user_id", "gov"),
        "spenders",
    )
    rank = row_number().over(
        Window.partitionBy(*CELL_KEYS).orderBy(desc("gov"), "user_id")
    )
    return (
        spenders.withColumn("spend_rank", rank)
        .filter(col("spend_rank") <= top_n)
        .join(
            spenders.groupBy(*CELL_KEYS).agg(F.sum("gov").alias("cell_gov")), CELL_KEYS
        )
        .selectExpr(
            *CELL_KEYS,
            "spend_rank",
            "user_id",
            "gov",
            "DOUBLE(gov) / DOUBLE(cell_gov) AS share_of_cell",
        )
    )


def compute_response_curve(
    audiences: DataFrame, campaigns: Campaigns, warehouse: Warehouse
) -> DataFrame:
    """Count new and cumulative buyers per cell for each day of the campaign."""
    campaign_dates = campaigns.calendar.selectExpr(
        "campaign", "start_date", "last_end_date AS end_date"
    )
    members = get_cell_members(audiences, campaigns).transform(by_user)
    member_windows = members.join(
        campaign_dates.filter("start_date <= end_date"), "campaign"
    )
    group_cols = [*CELL_KEYS, "start_date", "end_date"]
    return (
        compute_metrics(
            member_windows, warehouse, ["first_order_date"], campaigns.span()
        )
        .groupBy(*group_cols, "first_order_date")
        .count()
        .groupBy(*group_cols)
        .agg(
            expr("sum(count) AS members"),
            expr(
                "collect_list(struct(first_order_date, count)) FILTER (WHERE first_order_date IS NOT NULL) AS firsts"
            ),
        )
        .selectExpr("*", "map_from_entries(firsts) AS new_on")
        .selectExpr(
            "*", "posexplode(sequence(start_date, end_date)) AS (day_no, calendar_day)"
        )
        .selectExpr(
            *CELL_KEYS,
            "members",
            "calendar_day",
            "day_no",
            "coalesce(new_on[calendar_day], 0) AS new_buyers",
        )
        .withColumn(
            "cumulative_buyers",
            F.sum("new_buyers").over(Window.partitionBy(*CELL_KEYS).orderBy("day_no")),
        )
        .selectExpr(
            "* EXCEPT (members)", "cumulative_buyers / members AS cumulative_rate"
        )
    )


def attribute_orders(
    audiences: DataFrame, campaigns: Campaigns, warehouse: Warehouse
) -> DataFrame:
    """Attribute boxes to campaigns that had the buyer in a test cell and a promo active on the delivery date.

    `touched_*` credits every matching campaign, `last_touch_*` credits only the most recently started one, and
    `shared_gov` splits the value evenly among them (linear attribution).
    """
    test_members = get_cell_members(audiences, campaigns, "test_group").filter(
        "test_group = 'Test'"
    )
    touches = (
        test_members.select("campaign", "user_id")
        .transform(by_user)
        .distinct()
        .join(campaigns.periods(PROMO_PERIOD), "campaign")
        .join(
            delivery_ledger(warehouse, LedgerScope(campaigns.span(PROMO_PERIOD))),
            "user_id",
        )
        .filter("day BETWEEN start_date AND end_date")
    )
    recency_window = Window.partitionBy("user_id", "day").orderBy(
        desc("start_date"), "campaign"
    )
    touch_count = count("*").over(
        recency_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        touches.withColumns(
            {"is_last": row_number().over(recency_window) == 1, "rivals": touch_count}
        )
        .groupBy("campaign")
        .agg(
            expr("sum(delivered_boxes) AS touched_boxes"),
            expr("CAST(sum(delivered_gov) AS DECIMAL(28, 2)) AS touched_gov"),
            expr("sum(IF(is_last, delivered_boxes, 0)) AS last_touch_boxes"),
            expr(
                "CAST(sum(IF(is_last, delivered_gov, 0)) AS DECIMAL(28, 2)) AS last_touch_gov"
            ),
            expr("sum(DOUBLE(delivered_gov) / rivals) AS shared_gov"),
        )
    )


def compute_offer_funnel(
    warehouse: Warehouse, first_order_days: int = 14, repeat_days: int = 56
) -> DataFrame:
    """Count users at each funnel stage per offer: offered, redeemed, first order and repeat order."""
    offer_keys = ["offer_campaign_name", "discount_name"]
    recipients = (
        warehouse["offers"]
        .filter("internal_user_id IS NOT NULL")
        .groupBy(*offer_keys, col("internal_user_id").alias("user_id"))
        .agg(local_day("min(offer_redeemed_at)").alias("redeemed_on"))
    )
    deliveries = delivery_ledger(warehouse, LedgerScope()).selectExpr(
        "user_id AS buyer", "day"
    )
    join_condition = expr(
        f"user_id = buyer AND datediff(day, redeemed_on) BETWEEN 0 AND {repeat_days}"
    )
    in_first_order_window = f"datediff(day, redeemed_on) <= {first_order_days}"
    return (
        recipients.join(deliveries, join_condition, "left")
        .groupBy(*offer_keys, "user_id", "redeemed_on")
        .agg(
            expr(f"bool_or({in_first_order_window}) AS ordered_soon"),
            expr(f"bool_or(NOT {in_first_order_window}) AS ordered_later"),
        )
        .groupBy(*offer_keys)
        .agg(
            expr("count(*) AS offered_users"),
            expr("count(redeemed_on) AS redeemed_users"),
            expr("count_if(ordered_soon) AS ordered_users"),
            expr("count_if(ordered_soon AND ordered_later) AS repeat_users"),
        )
    )


def compute_acquired_subscriber_survival(
    audiences: DataFrame, campaigns: Campaigns, warehouse: Warehouse
) -> DataFrame:
    """Compute Kaplan-Meier survival curves per cell for members activated or reactivated during the promo period.

    Members who have not canceled by the campaigns' as-of date are right-censored on that date.
    """
    observation_period = DateBounds(campaigns.span(PROMO_PERIOD).first, campaigns.as_of)
    daily_status_changes = (
        warehouse["status_changes"]
        .filter(observation_period.may_hold("created_at"))
        .groupBy("user_id", local_day("created_at").alias("day"))
        .agg(
            F.min(status_change_time(ACTIVATION, REACTIVATION)).alias("won_at"),
            F.max(status_change_time(CANCELATION)).alias("left_at"),
        )
        .filter(observation_period.holds("day"))
    )
    entry_time = expr("min(IF(day <= end_date, won_at, NULL))").over(
        Window.partitionBy("user_id", *CELL_KEYS)
    )
    acquired_members = (
        get_cell_members(audiences, campaigns)
        .transform(by_user)
        .join(campaigns.periods(PROMO_PERIOD), "campaign")
        .join(daily_status_changes, "user_id")
        .filter("day >= start_date")
        .withColumn("entered_at", entry_time)
        .filter("entered_at IS NOT NULL")
        .groupBy(*CELL_KEYS, "user_id", "entered_at")
        .agg(expr("min(IF(left_at > entered_at, day, NULL)) AS left_on"))
    )
    duration = datediff(
        coalesce("left_on", day_literal(campaigns.as_of)), local_day("entered_at")
    )
    cell_window = Window.partitionBy(*CELL_KEYS)
    return (
        acquired_members.groupBy(*CELL_KEYS, duration.alias("duration_days"))
        .agg(
            expr("count(left_on) AS canceled"),
            expr("count_if(left_on IS NULL) AS censored"),
        )
        .withColumn(
            "at_risk",
            expr("sum(canceled + censored)").over(
                cell_window.orderBy(desc("duration_days"))
            ),
        )
        .withColumn(
            "survival",
            product(expr("1 - canceled / at_risk")).over(
                cell_window.orderBy("duration_days")
            ),
        )
        .select(
            *CELL_KEYS, "duration_days", "at_risk", "canceled", "censored", "survival"
        )
    )
