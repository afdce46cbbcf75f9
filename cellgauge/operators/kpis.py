"""KPI catalog: the inputs and display format of each KPI.

A *metric* is a value for one member in one period. A *total* counts or sums a metric over a segment, and a
*ratio* divides two totals. A *milestone* (`ordered_3rd_box`, `ordered_ds_2405`) is a flag parameterized by
a number in the template; its total has the same name.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column

from cellgauge.functions.formats import (
    format_average,
    format_count,
    format_money,
    format_percent,
    format_price,
)

MEMBER_METRICS = (
    "activated",
    "reactivated",
    "canceled",
    "active_at_end",
    "total_boxes_ordered",
    "gov",
    "desserts_ordered",
    "num_boxes_first_4_weeks",
    "ordered_week_4",
    "upgraded",
    "downgraded",
    "gift_card_purchase",
    "used_the_app",
    "num_referrals_sent",
    "sent_referral",
    "offer_redeemed",
)
NUMERIC_METRICS = (
    "total_boxes_ordered",
    "gov",
    "desserts_ordered",
    "num_boxes_first_4_weeks",
    "num_referrals_sent",
)
FLAG_METRICS = tuple(
    metric for metric in MEMBER_METRICS if metric not in NUMERIC_METRICS
)

SEGMENT_SIZE = "segment_responder_size"

# Maps each total to the member metric it aggregates.
TOTAL_TO_METRIC = {
    "cancelations": "canceled",
    "new_activations": "activated",
    "reactivations": "reactivated",
    "total_boxes_ordered": "total_boxes_ordered",
    "gov": "gov",
    "desserts_ordered": "desserts_ordered",
    "redeemed_offer_discount": "offer_redeemed",
    "total_active_at_end": "active_at_end",
    "total_upgrades": "upgraded",
    "total_downgrades": "downgraded",
    "gift_cards_purchased": "gift_card_purchase",
    "total_ordered_week_4": "ordered_week_4",
    "num_boxes_first_4_weeks": "num_boxes_first_4_weeks",
    "total_using_the_app": "used_the_app",
    "num_referrals_sent": "num_referrals_sent",
}


class Ratio(NamedTuple):
    numerator: str
    denominator: str
    printer: Callable[[Column], Column]


RATIOS = {
    "cancelation_rate": Ratio("cancelations", SEGMENT_SIZE, format_percent),
    "activation_rate": Ratio("new_activations", SEGMENT_SIZE, format_percent),
    "reactivation_rate": Ratio("reactivations", SEGMENT_SIZE, format_percent),
    "avg_boxes_ordered": Ratio("total_boxes_ordered", SEGMENT_SIZE, format_average),
    "aov": Ratio("gov", "total_boxes_ordered", format_price),
    "dessert_take_rate": Ratio(
        "desserts_ordered", "total_boxes_ordered", format_percent
    ),
    "pct_redeemed": Ratio("redeemed_offer_discount", SEGMENT_SIZE, format_percent),
    "pct_active_at_end": Ratio("total_active_at_end", SEGMENT_SIZE, format_percent),
    "pct_ordered_week_4": Ratio("total_ordered_week_4", SEGMENT_SIZE, format_percent),
    "avg_num_boxes_first_4_weeks": Ratio(
        "num_boxes_first_4_weeks", SEGMENT_SIZE, format_average
    ),
}


def get_required_totals(kpi: str) -> set[str]:
    """Return the totals that must be computed to report a KPI."""
    return set(RATIOS[kpi][:2]) - {SEGMENT_SIZE} if kpi in RATIOS else {kpi}


def get_source_metric(total: str) -> str:
    return TOTAL_TO_METRIC.get(total, total)


def get_formatter(kpi: str) -> Callable[[Column], Column]:
    if kpi in RATIOS:
        return RATIOS[kpi].printer
    return format_money if kpi == "gov" else format_count
