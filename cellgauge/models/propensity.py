"""Propensity model for ordering during a promotion."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cellgauge.models.features import (
    HISTORY_METRICS,
    HISTORY_FEATURES,
    fit_regression,
    predict,
)
from cellgauge.operators.audience import get_cell_members
from cellgauge.operators.campaigns import Campaigns
from cellgauge.operators.metrics import measure_members
from cellgauge.operators.settings import PROMO_PERIOD
from cellgauge.runtime import by_user, materialize
from cellgauge.sources.warehouse import Warehouse

PROMO_LENGTH = "log(greatest(datediff(end_date, start_date) + 1, 1) / 14)"
HAS_OFFER = (
    "test_group <=> 'Test' AND coalesce(offer_campaign_name, discount_name) IS NOT NULL"
)
FEATURES = (
    *HISTORY_FEATURES,
    PROMO_LENGTH,
    f"INT(active_before) * {PROMO_LENGTH}",
    "INT(has_offer)",
    "INT(has_offer AND active_before)",
)


def build_promo_examples(
    audiences: DataFrame, campaigns: Campaigns, warehouse: Warehouse
) -> DataFrame:
    """Return one row per campaign and member, with pre-campaign metrics and whether they `ordered` in the promotion."""
    members = (
        get_cell_members(
            audiences, campaigns, "test_group", "offer_campaign_name", "discount_name"
        )
        .transform(by_user)
        .groupBy("campaign", "user_id")
        .agg(expr(f"bool_or({HAS_OFFER}) AS has_offer"))
    )
    member_metrics = measure_members(
        members,
        campaigns,
        warehouse,
        [*HISTORY_METRICS, "first_order_date"],
        PROMO_PERIOD,
    )
    return materialize(
        member_metrics.selectExpr("*", "first_order_date IS NOT NULL AS ordered"),
        "examples",
    )


def train_propensity(examples: DataFrame) -> PipelineModel:
    """Fit on examples from completed campaigns. The model can be saved and reloaded with `PipelineModel.load`."""
    return fit_regression(examples, FEATURES, "ordered", "binomial")


def score_propensity(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add `score`, the probability of ordering. It uses only information available before the campaign starts."""
    return predict(model, examples, FEATURES, "score")
