"""Forecasts of customer churn and spend after a cutoff date.

Both models are trained on earlier windows of the same length that end before the cutoff. Actual outcomes are
returned alongside the forecast, so a past cutoff can be used as a backtest.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff

from cellgauge.functions.dates import day_literal
from cellgauge.functions.facts import is_qualifying_box
from cellgauge.models.features import (
    HISTORY_METRICS,
    HISTORY_FEATURES,
    fit_regression,
    predict,
    build_user_snapshots,
)
from cellgauge.runtime import materialize
from cellgauge.sources.warehouse import Warehouse

CHURN_WINDOWS = 8


def churn_risk(
    warehouse: Warehouse,
    cutoff: date,
    days: int = 28,
    training_windows: int = CHURN_WINDOWS,
) -> DataFrame:
    """Return the `risk` of canceling within `days` days, and the actual outcome, per user active before the cutoff.

    The classifier is trained on the last `training_windows` windows before the cutoff. Each example's features
    still cover the user's full history.
    """
    users = warehouse["status_changes"].select("user_id").dropna().distinct()
    snapshots = build_user_snapshots(
        users,
        warehouse,
        _get_window_starts(cutoff, days, training_windows),
        days,
        [*HISTORY_METRICS, "canceled"],
    )
    train_df, scoring_df = _split_at_cutoff(snapshots.filter("active_before"), cutoff)
    model = fit_regression(train_df, HISTORY_FEATURES, "canceled", "binomial")
    return predict(model, scoring_df, HISTORY_FEATURES, "risk").select(
        "user_id", "canceled", "risk"
    )


def value_forecast(warehouse: Warehouse, cutoff: date, days: int = 56) -> DataFrame:
    """Return each past buyer's `predicted_gov` and `actual_gov` for the `days` days starting at the cutoff.

    Spend is normalized by the customer's average box value, so one model fits both small and large plans.
    The model is trained on every window back to the first delivery.
    """
    boxes = warehouse["boxes"].filter(is_qualifying_box())
    buyers = boxes.selectExpr("internal_user_id AS user_id").distinct()
    history_days = (
        boxes.agg(datediff(day_literal(cutoff), F.min("delivery_date"))).first()[0] or 0
    )
    training_windows = max(history_days - 1, 0) // days
    snapshots = build_user_snapshots(
        buyers,
        warehouse,
        _get_window_starts(cutoff, days, training_windows),
        days,
        [*HISTORY_METRICS, "spend"],
    )
    with_box_value = snapshots.filter("lifetime_boxes > 0").selectExpr(
        "*", "greatest(DOUBLE(lifetime_gov) / lifetime_boxes, 1) AS box_value"
    )
    train_df, scoring_df = _split_at_cutoff(with_box_value, cutoff)
    model = fit_regression(
        train_df,
        HISTORY_FEATURES,
        "greatest(spend, 0) / box_value",
        "poisson",
        weight="box_value",
    )
    return predict(model, scoring_df, HISTORY_FEATURES, "boxes").selectExpr(
        "user_id", "spend AS actual_gov", "boxes * box_value AS predicted_gov"
    )


def _get_window_starts(cutoff: date, days: int, training_windows: int) -> list[date]:
    return [cutoff - timedelta(days=days * lag) for lag in range(training_windows + 1)]


def _split_at_cutoff(snapshots: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    snapshots = materialize(snapshots, "examples")
    is_before_cutoff = col("start_date") < day_literal(cutoff)
    return snapshots.filter(is_before_cutoff), snapshots.filter(~is_before_cutoff)
