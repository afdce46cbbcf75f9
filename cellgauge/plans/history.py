"""Point-in-time KPI history: each cell's KPIs as the daily run would have reported them on each campaign day.

A daily run sees only the rows loaded by that date. Instead of recomputing every day, facts are converted to deltas
on each member's metrics, dated by when they take effect. The deltas are aggregated per cell and day and then summed
cumulatively, so the facts are processed once regardless of the number of days.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    trunc,
)

from cellgauge.functions import facts
from cellgauge.functions.dates import DateBounds, day_literal, local_day
from cellgauge.operators.audience import CELL_KEYS, get_cell_members
from cellgauge.operators.campaigns import Campaigns
from cellgauge.runtime import broadcast_if_small, by_user, materialize
from cellgauge.sources.schemas import (
    DATE,
    LONG,
    MONEY,
    TEXT,
    conform_to_schema,
    build_schema,
)
from cellgauge.sources.stored import StoredTable
from cellgauge.sources.warehouse import Warehouse

_STATUS_FLAGS = {
    "new_activations": facts.ACTIVATION,
    "reactivations": facts.REACTIVATION,
    "cancelations": facts.CANCELATION,
}
_KPI_COLUMNS = (
    "members",
    "total_boxes_ordered",
    "gov",
    *_STATUS_FLAGS,
    "total_active_at_end",
)

KPI_HISTORY_SCHEMA = build_schema(
    campaign=TEXT,
    target_name=TEXT,
    as_of=DATE,
    **{name: MONEY if name == "gov" else LONG for name in _KPI_COLUMNS},
)


def open_history_store(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(
        spark, path, build_schema(KPI_HISTORY_SCHEMA, month=DATE), partition_by="month"
    )


def backfill(
    store: StoredTable,
    audiences: DataFrame,
    campaigns: Campaigns,
    warehouse: Warehouse,
    date_bounds: DateBounds = DateBounds(),
) -> None:
    """Overwrite the stored history within `date_bounds` (all dates by default), preserving rows for other dates."""
    months = [
        month
        for month in store.partitions()
        if str(date_bounds.first.replace(day=1)) <= month <= str(date_bounds.last)
    ]
    recomputed_rows = compute_kpi_history(audiences, campaigns, warehouse).filter(
        date_bounds.holds("as_of")
    )
    retained_rows = store.read(months).filter(~date_bounds.holds("as_of"))
    store.replace(
        recomputed_rows.withColumn("month", trunc("as_of", "month")).union(
            retained_rows
        ),
        months,
    )


def compute_kpi_history(
    audiences: DataFrame, campaigns: Campaigns, warehouse: Warehouse
) -> DataFrame:
    """Return campaign-to-date KPIs with one row per cell and `as_of` date.

    Dates run from the campaign's start to its last end date or `campaigns.as_of`, whichever is earlier.
    """
    last_day = least("last_end_date", day_literal(campaigns.as_of)).alias("last_day")
    campaign_dates = campaigns.calendar.select(
        "campaign", "start_date", last_day
    ).filter("start_date <= last_day")
    # Attach the cell up front so deltas can be pre-aggregated before the shuffle. A surrogate key keeps rows narrow.
    cells = campaigns.cells.select(*CELL_KEYS).join(campaign_dates, "campaign")
    cells = broadcast_if_small(
        cells.withColumn("cell_no", monotonically_increasing_id())
    )
    members = materialize(
        get_cell_members(audiences, campaigns).join(cells, CELL_KEYS), "members"
    )
    windows = by_user(members.select("user_id", "cell_no", "start_date", "last_day"))
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    deltas = (
        union_by_name(
            _compute_order_deltas(windows, warehouse, campaigns.span()),
            _compute_status_deltas(windows, warehouse),
        )
        .groupBy("cell_no", "as_of")
        .agg(*(F.sum(name).alias(name) for name in _KPI_COLUMNS if name != "members"))
        .join(cells, "cell_no")
    )
    cell_sizes = members.groupBy(*CELL_KEYS, "start_date", "last_day").count()
    date_spine = cell_sizes.withColumn(
        "as_of", explode(sequence("start_date", "last_day"))
    )
    daily_deltas = (
        union_by_name(
            deltas,
            date_spine.withColumn("members", expr("IF(as_of = start_date, count, 0)")),
        )
        .groupBy(*CELL_KEYS, "as_of")
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in _KPI_COLUMNS))
    )
    cumulative_window = "OVER (PARTITION BY campaign, target_name ORDER BY as_of)"
    return conform_to_schema(
        daily_deltas.withColumns(
            {name: expr(f"sum({name}) {cumulative_window}") for name in _KPI_COLUMNS}
        ),
        KPI_HISTORY_SCHEMA,
    )


def _compute_order_deltas(
    windows: DataFrame, warehouse: Warehouse, date_bounds: DateBounds
) -> DataFrame:
    """Compute daily deltas of box count and order value.

    A delivery date counts from its `known_on` date until an earlier delivery is known for each of its schedules.
    """
    deliveries = (
        warehouse["boxes"]
        .filter(facts.is_live_box() & date_bounds.holds("delivery_date"))
        .groupBy(
            expr("internal_user_id AS user_id"),
            expr("delivery_date AS day"),
            expr("delivery_schedule_type <=> 'normal' AS is_normal"),
            "delivery_schedule_name",
            greatest("delivery_date", local_day("loaded_at")).alias("known_on"),
        )
        .agg(expr("coalesce(sum(gov), 0) AS value"))
    )
    preceding_days_window = """OVER (PARTITION BY user_id, cell_no, is_normal, delivery_schedule_name
                            ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    delivery_day_window = "OVER (PARTITION BY user_id, cell_no, day ORDER BY as_of)"
    return (
        windows.join(by_user(deliveries), "user_id")
        .filter("day >= start_date AND known_on <= last_day")
        .withColumn("displaced_on", expr(f"min(known_on) {preceding_days_window}"))
        .withColumn(
            "opens", expr("INT(is_normal AND coalesce(known_on < displaced_on, true))")
        )
        .selectExpr(
            "*",
            "stack(2, known_on, opens, value * 1, displaced_on, -opens, value * 0) AS (as_of, up, more)",
        )
        .filter("as_of IS NOT NULL")
        .groupBy("user_id", "cell_no", "day", "as_of")
        .agg(F.sum("up").alias("up"), F.sum("more").cast(MONEY).alias("more"))
        .withColumn("counted", expr(f"BIGINT(sum(up) {delivery_day_window} > 0)"))
        .withColumn(
            "worth",
            expr(f"IF(counted = 1, sum(more) {delivery_day_window}, 0)").cast(MONEY),
        )
        .selectExpr(
            "cell_no",
            "as_of",
            f"counted - lag(counted, 1, 0) {delivery_day_window} AS total_boxes_ordered",
            f"worth - lag(worth, 1, 0) {delivery_day_window} AS gov",
        )
    )


def _compute_status_deltas(windows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Compute daily deltas of the status KPIs.

    Each change type counts once per member, when first known. Active status follows the latest known change.
    """
    status_changes = (
        warehouse["status_changes"]
        .filter("created_at IS NOT NULL")
        .withColumn("day", local_day("created_at"))
        .groupBy(
            "user_id",
            "day",
            "change_type",
            greatest("day", local_day("loaded_at")).alias("known_on"),
        )
        .agg(F.max("created_at").alias("created_at"))
    )
    flag_aggs = [
        expr(f"max(change_type <=> {code} AND day >= start_date) AS {name}")
        for name, code in _STATUS_FLAGS.items()
    ]
    is_active = coalesce(
        col("change_type").isin(*facts.ACTIVE_CODES), lit(False)
    ).alias("active")
    member_window = "OVER (PARTITION BY user_id, cell_no ORDER BY as_of)"
    running_states = {
        name: expr(f"max({name}) {member_window}") for name in _STATUS_FLAGS
    }
    running_states["total_active_at_end"] = expr(f"max(latest) {member_window}")[
        "active"
    ]
    return (
        windows.join(by_user(status_changes), "user_id")
        .withColumn("as_of", greatest("known_on", "start_date"))
        .filter("as_of BETWEEN start_date AND last_day")
        .groupBy("user_id", "cell_no", "as_of")
        .agg(F.max(struct("created_at", is_active)).alias("latest"), *flag_aggs)
        .withColumns(
            {name: state.cast("long") for name, state in running_states.items()}
        )
        .selectExpr(
            "cell_no",
            "as_of",
            *(
                f"{name} - lag({name}, 1, 0) {member_window} AS {name}"
                for name in running_states
            ),
        )
    )
