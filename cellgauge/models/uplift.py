"""Uplift model: estimates the incremental effect of an offer on a user's probability of ordering."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cellgauge.analytics.experiments import get_arm_members
from cellgauge.functions.dates import day_literal
from cellgauge.models.features import (
    HISTORY_METRICS,
    HISTORY_FEATURES,
    fit_regression,
    predict,
    build_user_snapshots,
)
from cellgauge.models.propensity import HAS_OFFER, PROMO_LENGTH
from cellgauge.operators.audience import CELL_KEYS, with_cell_labels
from cellgauge.operators.campaigns import Campaigns
from cellgauge.operators.identity import get_known_user_ids
from cellgauge.operators.metrics import measure_members
from cellgauge.operators.settings import PROMO_PERIOD
from cellgauge.runtime import broadcast_if_small, materialize
from cellgauge.sources.warehouse import Warehouse

METRICS = (*HISTORY_METRICS, "web_days_28d", "app_days_28d")
_ENGAGEMENT = "log1p(web_days_28d + app_days_28d)"
# Covariates interacted with the offer flag, so the treatment effect can vary by user.
_EFFECT_MODIFIERS = (
    "1",
    "INT(active_before)",
    "INT(days_since_joining IS NULL)",
    "log1p(lifetime_boxes)",
    "least(boxes_56d, 8) / 8",
    _ENGAGEMENT,
)
FEATURES = (
    *HISTORY_FEATURES,
    _ENGAGEMENT,
    PROMO_LENGTH,
    *(f"INT(has_offer) * {modifier}" for modifier in _EFFECT_MODIFIERS),
)


def build_experiment_examples(
    audiences: DataFrame, campaigns: Campaigns, warehouse: Warehouse
) -> DataFrame:
    """Build training examples from the offer and control cells of completed promotions.

    Holdout rates vary by campaign, so `weight` balances the treatment and control arms of each comparison.
    Otherwise the model would confound the offer's effect with differences between campaigns.
    """
    members = with_cell_labels(
        get_arm_members(audiences, campaigns),
        campaigns,
        "test_group",
        "offer_campaign_name",
        "discount_name",
    )
    assignments = members.filter(f"test_group = 'Control' OR ({HAS_OFFER})").selectExpr(
        *CELL_KEYS, "segment_group", "user_id", f"{HAS_OFFER} AS has_offer"
    )
    member_metrics = measure_members(
        assignments, campaigns, warehouse, [*METRICS, "first_order_date"], PROMO_PERIOD
    )
    examples = materialize(
        member_metrics.filter(col("end_date") < day_literal(campaigns.as_of)),
        "examples",
    )
    weights = (
        examples.groupBy(*CELL_KEYS, "segment_group", "has_offer")
        .count()
        .selectExpr(
            *CELL_KEYS,
            "sum(count) OVER (PARTITION BY campaign, segment_group) AS compared",
            "sum(count) OVER (PARTITION BY campaign, segment_group, has_offer) AS on_side",
        )
        .filter("on_side < compared")
        .selectExpr(*CELL_KEYS, "compared / on_side / 2 AS weight")
    )
    return examples.join(broadcast_if_small(weights), CELL_KEYS).selectExpr(
        "*", "first_order_date IS NOT NULL AS ordered"
    )


def train_uplift(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression of ordering, with interaction terms between the offer and customer history."""
    return fit_regression(examples, FEATURES, "ordered", "binomial", weight="weight")


def score_uplift(
    model: PipelineModel, warehouse: Warehouse, start: date, promo_days: int = 14
) -> DataFrame:
    """Predict each user's order probability with and without an offer, and the uplift, for a promotion from `start`."""
    users = build_user_snapshots(
        get_known_user_ids(warehouse["users"]), warehouse, [start], promo_days, METRICS
    )
    for has_offer, output_col in ((False, "p_without_offer"), (True, "p_with_offer")):
        users = predict(
            model, users.withColumn("has_offer", lit(has_offer)), FEATURES, output_col
        )
    return users.selectExpr(
        "user_id",
        "p_without_offer",
        "p_with_offer",
        "p_with_offer - p_without_offer AS uplift",
    )
