"""Model training and scoring on a warehouse snapshot."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest

from cellgauge.functions.dates import day_literal
from cellgauge.models import (
    forecasts,
    lookalikes,
    matching,
    propensity,
    segments,
    uplift,
)
from cellgauge.queries.snapshot import AS_OF, open_snapshot
from cellgauge.runtime import create_scratch_folder
from cellgauge.sources.warehouse import Warehouse

# These cutoff dates leave enough later data in the snapshot to backtest each forecast.
PROPENSITY_CUTOFF = date(2024, 4, 1)
CHURN_CUTOFF = date(2024, 6, 1)
VALUE_CUTOFF = date(2024, 5, 5)


def order_propensity_model(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    cutoff: date = PROPENSITY_CUTOFF,
    save_to: str | None = None,
) -> DataFrame:
    """Train on promotions that ended before the cutoff, and score order propensity for members of later ones."""
    examples_df = propensity.build_promo_examples(*open_snapshot(spark, folder, as_of))
    model = propensity.train_propensity(
        examples_df.filter(greatest("start_date", "end_date") < day_literal(cutoff))
    )
    model.save(save_to or f"{create_scratch_folder(spark, 'models')}/propensity")
    scoring_df = examples_df.filter(col("start_date") >= day_literal(cutoff))
    return propensity.score_propensity(model, scoring_df).select(
        "campaign", "user_id", "ordered", "score"
    )


def churn_risk_model(
    spark: SparkSession,
    folder: str,
    cutoff: date = CHURN_CUTOFF,
    training_windows: int = forecasts.CHURN_WINDOWS,
) -> DataFrame:
    """Predict each active subscriber's churn risk over the four weeks from the cutoff.

    The model is trained on the last `training_windows` four-week windows before the cutoff.
    """
    return forecasts.churn_risk(
        Warehouse.from_parquet(spark, folder), cutoff, training_windows=training_windows
    )


def customer_value_forecast(
    spark: SparkSession, folder: str, cutoff: date = VALUE_CUTOFF
) -> DataFrame:
    """Forecast each customer's order value over the eight weeks from the cutoff."""
    return forecasts.value_forecast(Warehouse.from_parquet(spark, folder), cutoff)


def behavior_segments(
    spark: SparkSession, folder: str, as_of: date = AS_OF, save_to: str | None = None
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    rfm_df = segments.compute_rfm_metrics(Warehouse.from_parquet(spark, folder), as_of)
    model = segments.train_segments(rfm_df)
    model.save(save_to or f"{create_scratch_folder(spark, 'models')}/segments")
    return segments.assign_segments(model, rfm_df)


def uplift_model(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Predict the uplift in each user's two-week order probability from an offer starting the day after `as_of`."""
    snapshot = open_snapshot(spark, folder, as_of)
    model = uplift.train_uplift(uplift.build_experiment_examples(*snapshot))
    return uplift.score_uplift(model, snapshot.warehouse, as_of + timedelta(days=1))


def matched_control_lift(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate lift for campaigns without a control cell, using similar uncontacted users as matched controls."""
    return matching.compute_matched_lift(*open_snapshot(spark, folder, as_of))


def lookalike_audience(
    spark: SparkSession,
    folder: str,
    as_of: date = AS_OF,
    share: float = lookalikes.DEFAULT_AUDIENCE_SHARE,
    seed: int = 0,
) -> DataFrame:
    """Select, per campaign, the top `share` of non-members by similarity to its responders."""
    return lookalikes.build_lookalike_audiences(
        *open_snapshot(spark, folder, as_of), share, seed
    )
