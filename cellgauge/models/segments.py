"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, expr

from cellgauge.functions.dates import DateBounds, day_literal
from cellgauge.models.features import require_examples, with_features
from cellgauge.operators.ledgers import LedgerScope, delivery_ledger
from cellgauge.runtime import run_in_parallel, materialize
from cellgauge.sources.warehouse import Warehouse

FEATURES = tuple(
    f"log1p(greatest({name}, 0))" for name in ("recency_days", "lifetime_boxes", "gov")
)


def compute_rfm_metrics(warehouse: Warehouse, as_of: date) -> DataFrame:
    """Return each buyer's days since last delivery, delivery day count and order value, through `as_of` inclusive."""
    rfm_metrics = (
        delivery_ledger(warehouse, LedgerScope(DateBounds(last=as_of)))
        .groupBy("user_id")
        .agg(
            datediff(day_literal(as_of), F.max("day")).alias("recency_days"),
            expr("count(*) AS lifetime_boxes"),
            expr("CAST(sum(delivered_gov) AS DECIMAL(28, 2)) AS gov"),
        )
    )
    return materialize(rfm_metrics, "habits")


def train_segments(
    rfm_metrics: DataFrame, num_segments: int = 5, seed: int = 0, restarts: int = 4
) -> PipelineModel:
    """Fit k-means on standardized, log-scaled RFM metrics, keeping the restart with the lowest training cost."""
    features_df = with_features(require_examples(rfm_metrics), FEATURES)
    scaler = StandardScaler(inputCol="features", outputCol="point", withMean=True).fit(
        features_df
    )
    scaled_df = scaler.transform(features_df)

    def fit_kmeans(seed_offset: int) -> KMeansModel:
        return KMeans(
            featuresCol="point",
            predictionCol="segment",
            k=num_segments,
            seed=seed + seed_offset,
            maxIter=40,
            tol=5e-3,
        ).fit(scaled_df)

    models = run_in_parallel(rfm_metrics.sparkSession, fit_kmeans, range(restarts))
    return PipelineModel(
        [scaler, min(models, key=lambda model: model.summary.trainingCost)]
    )


def assign_segments(model: PipelineModel, rfm_metrics: DataFrame) -> DataFrame:
    """Add `segment`, the nearest cluster. Also accepts a saved model loaded with `PipelineModel.load`."""
    return model.transform(with_features(rfm_metrics, FEATURES)).drop(
        "features", "point"
    )
