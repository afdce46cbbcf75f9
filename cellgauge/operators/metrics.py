"""Per-user metrics over date windows, used as the base table for all reports, tests and models.

Each metric aggregates the ledger rows that fall within a window. The ledgers required by the requested
metrics are unioned, joined to the members once, and aggregated once. Both sides are partitioned by user,
so the joined rows are never shuffled, regardless of the number of campaigns and metrics. Each member stays
a single row through the aggregation and is expanded to one row per campaign period afterwards.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_max, expr

from cellgauge.functions.dates import DateBounds
from cellgauge.operators import ledgers
from cellgauge.operators.campaigns import Campaigns
from cellgauge.operators.ledgers import LedgerScope
from cellgauge.operators.redemption import with_redemption
from cellgauge.operators.settings import PROMO_PERIOD
from cellgauge.runtime import by_user
from cellgauge.sources.schemas import KPI_SWITCHES
from cellgauge.sources.warehouse import Warehouse

LedgerBuilder = Callable[[Warehouse, LedgerScope], DataFrame]


@dataclass(frozen=True)
class RowRange:
    """A SQL predicate selecting the ledger rows for a window, and the lookback in days before its start."""

    condition: str
    look_back: float = 0


SINCE_START = RowRange("day BETWEEN start_date AND last_end_date")
BEFORE_START = RowRange("day < start_date", math.inf)
STATUS_HISTORY = RowRange("changed_at IS NOT NULL AND day <= last_end_date", math.inf)
# The four weeks start at the first delivery in the campaign and may extend past a period's end date.
FIRST_4_WEEKS = RowRange(f"{SINCE_START.condition} AND box_4_weeks_back < start_date")
FIRST_OCCURRENCE_FILTER = "seen_on < start_date"

# SQL templates that convert an aggregate to its final value. Flags, counts and amounts default to false or zero.
FLAG_EXPR = "coalesce({value}, false)"
COUNT_EXPR = "coalesce({value}, 0)"
MONEY_EXPR = "CAST(coalesce({value}, 0) AS DECIMAL(28, 2))"
NULLABLE_EXPR = "{value}"
DAYS_AGO_EXPR = "datediff(start_date, {value})"


@dataclass(frozen=True)
class Metric:
    """A metric definition: `aggregate` over the `ledger` rows in `reach` that match the `only` filter.

    `shape` is the SQL template for the final value. If `at_end` is set, the metric is aggregated separately
    up to each period's end date; otherwise it is aggregated once for all periods.
    """

    ledger: LedgerBuilder
    aggregate: str
    shape: str
    reach: RowRange = SINCE_START
    only: str = "true"
    at_end: bool = False


def occurrence_metric(ledger: LedgerBuilder, condition: str) -> Metric:
    """Build a flag for whether `condition` occurred in a period. One `min(day)` aggregate serves all periods."""
    return Metric(
        ledger, "min(day)", "coalesce({value} <= {end}, false)", only=condition
    )


def lookback_range(days: int) -> RowRange:
    return RowRange(f"datediff(start_date, day) BETWEEN 1 AND {days}", days)


_status = ledgers.status_ledger
_orders = ledgers.order_ledger
_deliveries = ledgers.delivery_ledger
_invites = ledgers.invite_ledger
_app = ledgers.app_ledger

METRICS = {
    # Report metrics.
    "activated": occurrence_metric(_status, "has_activation"),
    "reactivated": occurrence_metric(_status, "has_reactivation"),
    "canceled": occurrence_metric(_status, "has_cancelation"),
    "active_at_end": Metric(
        _status,
        "max_by(ends_active, changed_at)",
        FLAG_EXPR,
        STATUS_HISTORY,
        at_end=True,
    ),
    "last_change_at": Metric(
        _status, "max(changed_at)", NULLABLE_EXPR, STATUS_HISTORY, at_end=True
    ),
    "total_boxes_ordered": Metric(
        _orders,
        "count_if(opens_day)",
        COUNT_EXPR,
        only=FIRST_OCCURRENCE_FILTER,
        at_end=True,
    ),
    "gov": Metric(
        _orders,
        "sum(order_value)",
        MONEY_EXPR,
        only=FIRST_OCCURRENCE_FILTER,
        at_end=True,
    ),
    "desserts_ordered": Metric(
        _orders,
        "sum(dessert_boxes)",
        COUNT_EXPR,
        only=FIRST_OCCURRENCE_FILTER,
        at_end=True,
    ),
    "first_delivery_date": Metric(_orders, "min(day)", NULLABLE_EXPR, FIRST_4_WEEKS),
    "num_boxes_first_4_weeks": Metric(
        _orders,
        "count_if(opens_day)",
        COUNT_EXPR,
        FIRST_4_WEEKS,
        FIRST_OCCURRENCE_FILTER,
    ),
    "ordered_week_4": Metric(
        _orders,
        "bool_or(box_3_weeks_back >= start_date)",
        FLAG_EXPR,
        FIRST_4_WEEKS,
        FIRST_OCCURRENCE_FILTER,
    ),
    "upgraded": occurrence_metric(ledgers.plan_ledger, "has_upgrade"),
    "downgraded": occurrence_metric(ledgers.plan_ledger, "has_downgrade"),
    "gift_card_purchase": occurrence_metric(ledgers.gift_card_ledger, "has_gift_card"),
    # App usage is evaluated in UTC, with a cutoff at 00:00 on the end date.
    "used_the_app": Metric(
        _app,
        "min(app_opened_at)",
        "coalesce({value} <= CAST({end} AS TIMESTAMP_NTZ), false)",
    ),
    "num_referrals_sent": Metric(
        _invites,
        "sum(invited_addresses)",
        COUNT_EXPR,
        only=FIRST_OCCURRENCE_FILTER,
        at_end=True,
    ),
    "sent_referral": occurrence_metric(_invites, "invited_addresses IS NOT NULL"),
    # These include every qualifying box in the window; unlike report metrics, they don't deduplicate by schedule.
    "first_order_date": Metric(
        _deliveries, "min(day)", NULLABLE_EXPR, only="delivered_boxes > 0", at_end=True
    ),
    "spend": Metric(_deliveries, "sum(delivered_gov)", MONEY_EXPR, at_end=True),
    # Features computed from activity before the window start.
    "lifetime_boxes": Metric(
        _deliveries, "count(delivered_boxes)", COUNT_EXPR, BEFORE_START
    ),
    "lifetime_gov": Metric(_deliveries, "sum(delivered_gov)", MONEY_EXPR, BEFORE_START),
    "boxes_14d": Metric(
        _deliveries, "count(delivered_boxes)", COUNT_EXPR, lookback_range(14)
    ),
    "boxes_56d": Metric(
        _deliveries, "count(delivered_boxes)", COUNT_EXPR, lookback_range(56)
    ),
    "gov_56d": Metric(
        _deliveries, "sum(delivered_gov)", MONEY_EXPR, lookback_range(56)
    ),
    "days_since_first_box": Metric(
        _deliveries, "min(day)", DAYS_AGO_EXPR, BEFORE_START, "delivered_boxes > 0"
    ),
    "days_since_last_box": Metric(
        _deliveries, "max(day)", DAYS_AGO_EXPR, BEFORE_START, "delivered_boxes > 0"
    ),
    "active_before": Metric(
        _status, "max_by(ends_active, changed_at)", FLAG_EXPR, BEFORE_START
    ),
    "days_since_joining": Metric(
        _status,
        "max(day)",
        DAYS_AGO_EXPR,
        BEFORE_START,
        "(has_activation OR has_reactivation)",
    ),
    "earlier_cancelations": Metric(
        _status, "count_if(has_cancelation)", COUNT_EXPR, BEFORE_START
    ),
    "web_days_28d": Metric(
        ledgers.web_ledger, "count(has_web_visit)", COUNT_EXPR, lookback_range(28)
    ),
    "app_days_28d": Metric(
        _app, "count(app_opened_at)", COUNT_EXPR, lookback_range(28)
    ),
    "earlier_invites": Metric(
        _invites, "sum(invited_addresses)", COUNT_EXPR, BEFORE_START
    ),
    "earlier_gift_cards": Metric(
        ledgers.gift_card_ledger, "count(has_gift_card)", COUNT_EXPR, BEFORE_START
    ),
}

# The only metric that is independent of dates, so it has no ledger.
REDEEMED_METRIC = "offer_redeemed"

_NTH_BOX_PATTERN = re.compile("ordered_([0-9]+)(?:st|nd|rd|th)_box")
_SCHEDULE_PATTERN = re.compile("ordered_ds_([0-9]+)")


def get_metric(name: str) -> Metric:
    """Look up a metric in `METRICS`, or build a milestone metric such as `ordered_3rd_box` or `ordered_ds_2405`."""
    if box_match := _NTH_BOX_PATTERN.fullmatch(name):
        return occurrence_metric(
            _orders,
            f"box_number = TRY_CAST('{box_match[1]}' AS INT) AND {FIRST_OCCURRENCE_FILTER}",
        )
    if schedule_match := _SCHEDULE_PATTERN.fullmatch(name):
        return occurrence_metric(_orders, f"schedule = '{schedule_match[1]}'")
    if name not in METRICS:
        raise ValueError(f"unknown metric {name!r}")
    return METRICS[name]


def compute_metrics(
    windows: DataFrame,
    warehouse: Warehouse,
    names: Iterable[str],
    date_bounds: DateBounds,
) -> DataFrame:
    """Add the requested metrics to distinct rows with `user_id`, `start_date` and `end_date` columns.

    `date_bounds` must cover all windows. Only the source tables required by the requested metrics are read.
    """
    names = list(names)
    bounded_windows = windows.selectExpr(
        "*", "end_date AS last_end_date", "end_date AS end_0"
    )
    aggregated = _aggregate_metrics(
        bounded_windows,
        windows.columns,
        [0],
        dict.fromkeys(names, date_bounds),
        warehouse,
    )
    value_exprs = [
        f"{get_metric(name).shape.format(value=f'{name}_0', end='end_date')} AS {name}"
        for name in names
    ]
    return aggregated.selectExpr(*windows.columns, *value_exprs)


def measure_members(
    members: DataFrame,
    campaigns: Campaigns,
    warehouse: Warehouse,
    names: Iterable[str],
    period: str | None = None,
    at_promo: Mapping[str, Campaigns] | None = None,
) -> DataFrame:
    """Compute the requested metrics per member and campaign period, or only for `period` if given.

    `members` must contain distinct rows with `campaign` and `user_id`; its other columns are preserved.
    `offer_redeemed` depends on the cell, so it also requires `target_name`.

    For each metric in `at_promo`, every row also gets `promo_<name>`, the member's value in the promo period.
    It is valid only for the campaigns mapped to that metric, because only their date range is read for it.
    """
    names, at_promo = list(dict.fromkeys(names)), at_promo or {}
    metric_spans = {
        name: _get_required_span(name, campaigns, period)
        for name in names
        if name != REDEEMED_METRIC
    }
    for name, promo_campaigns in at_promo.items():
        if name != REDEEMED_METRIC:
            promo_span = _get_required_span(name, promo_campaigns, PROMO_PERIOD)
            metric_spans[name] = promo_span | metric_spans.get(name, promo_span)
    member_columns = members.columns
    if REDEEMED_METRIC in (*names, *at_promo):
        members = with_redemption(members, campaigns, warehouse)

    period_numbers = {
        name: number for number, name in enumerate(campaigns.period_names, start=1)
    }
    required_periods = sorted(
        {period_numbers[PROMO_PERIOD], period_numbers[period]}
        if period
        else period_numbers.values()
    )
    calendar = campaigns.calendar.selectExpr(
        "*",
        *(
            f"map_from_arrays(periods.period_no, periods.end_date)[{n}] AS end_{n}"
            for n in required_periods
        ),
    )
    if not any(get_metric(name).reach == FIRST_4_WEEKS for name in metric_spans):
        calendar = calendar.withColumn(
            "last_end_date", array_max(array(*(f"end_{n}" for n in required_periods)))
        )
    windows = by_user(members).join(calendar.drop("periods"), "campaign")
    aggregated = _aggregate_metrics(
        windows,
        members.columns,
        required_periods,
        metric_spans,
        warehouse,
        campaigns.first_weekday,
    )

    periods = calendar.selectExpr(
        "campaign",
        "start_date",
        f"end_{period_numbers[PROMO_PERIOD]} AS promo_end_date",
        "inline(periods)",
    )
    if period:
        periods = periods.filter(f"period_no = {period_numbers[period]}")
    return aggregated.join(periods, "campaign").selectExpr(
        *member_columns,
        "period_name",
        "start_date",
        "end_date",
        *(
            f"{_metric_value_expr(name, required_periods, 'end_date')} AS {name}"
            for name in names
        ),
        *(
            f"{_metric_value_expr(name, [period_numbers[PROMO_PERIOD]], 'promo_end_date')} AS promo_{name}"
            for name in at_promo
        ),
    )


def find_reached_milestones(
    members: DataFrame, campaigns: Campaigns, warehouse: Warehouse
) -> DataFrame:
    """Return one row per member, period and reached milestone `kpi` listed in the campaign's template."""
    milestones_by_campaign = {
        name: set(spec.kpis) - set(KPI_SWITCHES)
        for name, spec in campaigns.specs.items()
    }
    milestones = sorted(set().union(*milestones_by_campaign.values()))
    campaigns = campaigns.only(
        [name for name, kpis in milestones_by_campaign.items() if kpis]
    )
    reached_sql = ", ".join(f"IF({name}, '{name}', NULL)" for name in milestones)
    return (
        measure_members(
            members.join(campaigns.calendar, "campaign", "left_semi"),
            campaigns,
            warehouse,
            milestones,
        )
        .join(campaigns.settings.select("campaign", "kpis"), "campaign")
        .selectExpr(
            *members.columns,
            "period_name",
            f"explode(array({reached_sql})::ARRAY<STRING>) AS kpi",
            "kpis",
        )
        .filter("array_contains(kpis, kpi)")
        .drop("kpis")
    )


def _get_required_span(
    name: str, campaigns: Campaigns, period: str | None
) -> DateBounds:
    return campaigns.span(None if get_metric(name).reach == FIRST_4_WEEKS else period)


def _aggregate_metrics(
    windows: DataFrame,
    keys: Sequence[str],
    period_numbers: Sequence[int],
    metric_spans: Mapping[str, DateBounds],
    warehouse: Warehouse,
    first_weekday: str = "SUN",
) -> DataFrame:
    """Aggregate by `keys` into `<metric>_<n>` columns (up to `end_<n>`) or `<metric>_0` (shared by all periods).

    `metric_spans` maps each metric name to the date range it is needed for.
    """
    if not metric_spans:
        return windows.select(*keys)
    metrics = {name: get_metric(name) for name in metric_spans}
    end_filters = {number: f" AND day <= end_{number}" for number in period_numbers}
    agg_exprs = [
        expr(
            f"{metric.aggregate} FILTER (WHERE {metric.only} AND {metric.reach.condition}{end_filter}) AS {name}_{number}"
        )
        for name, metric in metrics.items()
        for number, end_filter in (end_filters if metric.at_end else {0: ""}).items()
    ]
    range_condition = " OR ".join(
        sorted({f"({metric.reach.condition})" for metric in metrics.values()})
    )
    activity = _union_ledgers(metric_spans, warehouse, first_weekday).withColumnRenamed(
        "user_id", "actor"
    )
    return (
        windows.join(activity, expr(f"user_id = actor AND ({range_condition})"), "left")
        .groupBy(*keys)
        .agg(*agg_exprs)
    )


def _metric_value_expr(
    name: str, period_numbers: Sequence[int], end_column: str
) -> str:
    """Build the SQL expression for a metric's final value from the output of `_aggregate_metrics`.

    If a single period is given, that period is used; otherwise the row's `period_no` selects it.
    """
    if name == REDEEMED_METRIC:
        return name
    metric = get_metric(name)
    if not metric.at_end:
        agg_expr = f"{name}_0"
    elif len(period_numbers) == 1:
        agg_expr = f"{name}_{period_numbers[0]}"
    else:
        agg_expr = f"CASE period_no {' '.join(f'WHEN {number} THEN {name}_{number}' for number in period_numbers)} END"
    return metric.shape.format(value=agg_expr, end=end_column)


def _union_ledgers(
    metric_spans: Mapping[str, DateBounds], warehouse: Warehouse, first_weekday: str
) -> DataFrame:
    """Union the ledgers required by the metrics, limiting each to the date range its metrics need."""
    ledger_spans: dict[LedgerBuilder, DateBounds] = {}
    for name, span in metric_spans.items():
        metric = get_metric(name)
        required_span = span.looking_back(metric.reach.look_back)
        ledger_spans[metric.ledger] = required_span | ledger_spans.get(
            metric.ledger, required_span
        )
    box_numbers = tuple(
        box_match[1]
        for box_match in map(_NTH_BOX_PATTERN.fullmatch, metric_spans)
        if box_match
    )
    ledger_dfs = {
        ledger: ledger(warehouse, LedgerScope(span, box_numbers, first_weekday))
        for ledger, span in ledger_spans.items()
    }
    if _orders not in ledger_dfs or len(ledger_dfs) == 1:
        return reduce(_union_by_name, ledger_dfs.values())
    # The order ledger is already partitioned by user. Partition the others to match so the union needs no shuffle.
    return _union_by_name(
        ledger_dfs.pop(_orders),
        reduce(_union_by_name, ledger_dfs.values()).transform(by_user),
    )


def _union_by_name(upper: DataFrame, lower: DataFrame) -> DataFrame:
    return upper.unionByName(lower, allowMissingColumns=True)
