"""Pre-aggregate fact tables into *ledgers*: daily rollups with a few rows per `user_id` and `day`.

Ledgers are campaign-independent, so one scan of a fact table serves all campaigns. Aggregating before
partitioning by user limits skew: even for an account with a third of all fact rows, the rows sent to a task
are bounded by the number of calendar days.

Some metrics count only the first occurrence of a value in a period, such as a delivery schedule or an invited
email address. Their ledgers include `seen_on`, the date of the previous occurrence. A row is the first in a
period if and only if `seen_on` precedes the period's start, which turns distinct counts into plain sums.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lag,
    lit,
    unix_date,
    when,
)

from cellgauge.functions import facts
from cellgauge.functions.dates import DateBounds, local_day, week_start
from cellgauge.functions.facts import (
    ACTIVATION,
    CANCELATION,
    PLAN_KEYS,
    REACTIVATION,
    WEB,
)
from cellgauge.operators.identity import build_account_lookup
from cellgauge.operators.skew import salted_lookup
from cellgauge.runtime import by_user
from cellgauge.sources.warehouse import Warehouse

# Earlier than any valid template date.
SENTINEL_DATE = "DATE'0000-01-01'"


@dataclass(frozen=True)
class LedgerScope:
    """The date range and options used to build a ledger."""

    span: DateBounds = DateBounds()
    # The nth_delivery values required by milestones, as digit strings.
    box_numbers: tuple[str, ...] = ()
    first_weekday: str = "SUN"


def status_ledger(warehouse: Warehouse, scope: LedgerScope) -> DataFrame:
    """Aggregate status changes per user and day: change type flags, latest timestamp and end-of-day status."""
    changes = _scope_by_local_day(
        warehouse["status_changes"], "user_id", "created_at", scope
    )
    return changes.groupBy("user_id", "day").agg(
        expr(f"bool_or(change_type <=> {ACTIVATION}) AS has_activation"),
        expr(f"bool_or(change_type <=> {REACTIVATION}) AS has_reactivation"),
        expr(f"bool_or(change_type <=> {CANCELATION}) AS has_cancelation"),
        expr("max(created_at) AS changed_at"),
        facts.is_active_after_changes().alias("ends_active"),
    )


def delivery_ledger(warehouse: Warehouse, scope: LedgerScope) -> DataFrame:
    """Return the count and total value of qualifying boxes per user and day."""
    boxes = _scope_by_delivery_day(
        warehouse["boxes"].filter(facts.is_qualifying_box()), scope
    )
    return boxes.groupBy("user_id", "day").agg(
        expr("count(*) AS delivered_boxes"),
        expr("coalesce(sum(gov), 0) AS delivered_gov"),
    )


def order_ledger(warehouse: Warehouse, scope: LedgerScope) -> DataFrame:
    """Aggregate all live boxes on days with at least one qualifying box, following the report's counting rules.

    A day counts in a period if it is the first delivery day of any normal schedule in that period, so `seen_on`
    is the earliest previous delivery day across the day's schedules. `opens_day` is true on exactly one row per
    user and day. `box_3_weeks_back` and `box_4_weeks_back` are the user's latest order dates at least that many
    calendar weeks earlier.
    """
    is_milestone_box = col("nth_delivery").isin(
        [lit(number).try_cast("int") for number in scope.box_numbers]
    )
    order_lines = (
        _scope_by_delivery_day(warehouse["boxes"].filter(facts.is_live_box()), scope)
        .selectExpr("*", "delivery_schedule_type <=> 'normal' AS is_normal")
        .groupBy(
            "user_id",
            "day",
            "is_normal",
            expr("IF(is_normal, delivery_schedule_name, NULL) AS schedule"),
            when(is_milestone_box, col("nth_delivery")).alias("box_number"),
        )
        .agg(
            expr("sum(gov) AS order_value"),
            expr("count_if(dessert_plates > 0) AS dessert_boxes"),
        )
        .transform(by_user)
    )
    schedule_window = "PARTITION BY user_id, is_normal, schedule ORDER BY day"
    day_window = "PARTITION BY user_id, week, day ORDER BY previous NULLS LAST"
    week_window_prefix = (
        "PARTITION BY user_id ORDER BY week RANGE BETWEEN UNBOUNDED PRECEDING AND"
    )
    return (
        order_lines.selectExpr(
            "*",
            f"IF(is_normal, lag(day, 1, {SENTINEL_DATE}) OVER ({schedule_window}), NULL) AS previous",
        )
        .withColumn("week", unix_date(week_start("day", scope.first_weekday)))
        .selectExpr(
            "*",
            f"min(previous) OVER ({day_window}) AS seen_on",
            f"row_number() OVER ({day_window}) = 1 AS opens_day",
        )
        .filter("seen_on IS NOT NULL")
        .selectExpr(
            "* EXCEPT (is_normal, previous, week)",
            f"coalesce(max(day) OVER ({week_window_prefix} 21 PRECEDING), {SENTINEL_DATE}) AS box_3_weeks_back",
            f"coalesce(max(day) OVER ({week_window_prefix} 28 PRECEDING), {SENTINEL_DATE}) AS box_4_weeks_back",
        )
    )


def parse_plan_change_events(events: DataFrame) -> DataFrame:
    """Parse the four plan fields of web plan-change events into integer columns, dropping malformed events."""
    changes = events.filter(
        (col("platform") == WEB) & (col("event") == facts.PLAN_CHANGED)
    )
    # The explode blocks predicate pushdown, so the JSON is parsed once per event instead of again for each filter.
    parsed = changes.withColumn(
        "plan", explode(array(facts.parse_plan_properties("properties")))
    )
    flattened = parsed.withColumns(
        {key: facts.parse_strict_int(col("plan")[key]) for key in PLAN_KEYS}
    )
    return flattened.dropna(subset=PLAN_KEYS).drop("plan")


def plan_ledger(warehouse: Warehouse, scope: LedgerScope) -> DataFrame:
    """Flag plan upgrades and downgrades per user and day."""
    events = _scope_by_local_day(
        warehouse.web_events(), "user_id", "client_timestamp", scope
    )
    size_delta = facts.plan_size_delta()
    return (
        parse_plan_change_events(events)
        .groupBy("user_id", "day")
        .agg(
            bool_or(size_delta > 0).alias("has_upgrade"),
            bool_or(size_delta < 0).alias("has_downgrade"),
        )
    )


def web_ledger(warehouse: Warehouse, scope: LedgerScope) -> DataFrame:
    """Return one row per user and day with a website visit."""
    visits = _scope_by_local_day(
        warehouse.web_events(), "user_id", "client_timestamp", scope
    )
    return visits.selectExpr("user_id", "day", "true AS has_web_visit").distinct()


def app_ledger(warehouse: Warehouse, scope: LedgerScope) -> DataFrame:
    """Return the first app event timestamp per user and UTC day. An external id may map to several users."""
    daily_opens = (
        warehouse.app_events()
        .filter(scope.span.may_hold("client_timestamp"))
        .groupBy(
            expr("external_user_id AS external_id"),
            expr("DATE(client_timestamp) AS day"),
        )
        .agg(F.min("client_timestamp").alias("app_opened_at"))
    )
    # Each external id has at most one row per day, so only the account side of the join can be skewed.
    user_opens = salted_lookup(
        build_account_lookup(warehouse["users"], "external_id"),
        daily_opens,
        ["external_id"],
    )
    return user_opens.groupBy("user_id", "day").agg(
        F.min("app_opened_at").alias("app_opened_at")
    )


def gift_card_ledger(warehouse: Warehouse, scope: LedgerScope) -> DataFrame:
    """Return one row per user and day with a gift card purchase."""
    orders = _scope_by_local_day(
        warehouse["gift_card_orders"],
        "sender_internal_user_id",
        "gift_card_order_placed_at",
        scope,
    )
    return orders.selectExpr("user_id", "day", "true AS has_gift_card").distinct()


def invite_ledger(warehouse: Warehouse, scope: LedgerScope) -> DataFrame:
    """Count the distinct email addresses invited per user, day and previous invite date (`seen_on`)."""
    invites = _scope_by_local_day(
        warehouse["referral_invites"], "referrer_internal_user_id", "sent_at", scope
    )
    previous_invite_day = lag("day").over(
        Window.partitionBy("user_id", "sent_to_email").orderBy("day")
    )
    return (
        invites.select("user_id", "sent_to_email", "day")
        .distinct()
        .withColumn("seen_on", coalesce(previous_invite_day, expr(SENTINEL_DATE)))
        .groupBy("user_id", "day", "seen_on")
        .agg(count("sent_to_email").alias("invited_addresses"))
    )


def _scope_by_local_day(
    df: DataFrame, user_col: str, timestamp_col: str, scope: LedgerScope
) -> DataFrame:
    in_scope = df.filter(col(user_col).isNotNull() & scope.span.may_hold(timestamp_col))
    return in_scope.withColumns(
        {"user_id": col(user_col), "day": local_day(timestamp_col)}
    )


def _scope_by_delivery_day(boxes: DataFrame, scope: LedgerScope) -> DataFrame:
    in_scope = boxes.filter(
        col("internal_user_id").isNotNull() & scope.span.holds("delivery_date")
    )
    return in_scope.withColumnsRenamed(
        {"internal_user_id": "user_id", "delivery_date": "day"}
    )
