"""Customer history features and regression helpers shared by the models."""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VarianceThresholdSelector
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, count, date_add, explode, expr

from cellgauge.errors import CellgaugeError
from cellgauge.functions.dates import DateBounds, day_literal
from cellgauge.operators.metrics import compute_metrics
from cellgauge.runtime import materialize_with_aggregates, get_shuffle_partitions
from cellgauge.sources.warehouse import Warehouse

# Bounds task memory: each task holds the running aggregates of all its windows and sorts the history of all its users.
WINDOWS_PER_TASK = 100_000

HISTORY_METRICS = (
    "active_before",
    "lifetime_boxes",
    "lifetime_gov",
    "boxes_14d",
    "boxes_56d",
    "gov_56d",
    "days_since_first_box",
    "days_since_last_box",
    "days_since_joining",
    "earlier_cancelations",
)

# Every feature is bounded or log-scaled, so that outliers such as staff or bot accounts cannot skew the fit.
HISTORY_FEATURES = (
    "INT(active_before)",
    "INT(lifetime_boxes > 0)",
    "log1p(lifetime_boxes)",
    "least(boxes_14d, 2)",
    "least(boxes_56d, 8) / 8",
    "INT(active_before) * least(boxes_56d, 8) / 8",
    "INT(active_before) * coalesce(least(7 * lifetime_boxes / (days_since_first_box + 7), 1), 0)",
    "coalesce(exp(-days_since_last_box / 28), 0)",
    "INT(days_since_joining IS NULL)",
    "coalesce(exp(-days_since_joining / 28), 0)",
    "coalesce(log1p(days_since_joining), 0)",
    "log1p(earlier_cancelations)",
)


def profile(bin_edges: Mapping[str, Sequence[float]]) -> Column:
    """Bin each metric and return the bin labels as an array like `["boxes_56d:2", ...]`.

    Bins are defined by their lower edges. Nulls and values below the first edge go in bin 0.
    """

    def build_bin_expr(name: str) -> str:
        bin_index = " + ".join(
            f"IF(DOUBLE({name}) >= {edge}, 1, 0)" for edge in bin_edges[name]
        )
        return f"concat('{name}:', {bin_index})"

    return expr(f"array({', '.join(map(build_bin_expr, bin_edges))})")


def build_user_snapshots(
    users: DataFrame,
    warehouse: Warehouse,
    start_dates: Sequence[date],
    days: int,
    metrics: Iterable[str],
) -> DataFrame:
    """Compute metrics for distinct `user_id` rows over a `days`-day window from each of a few start dates.

    The partition count scales with the number of windows to keep per-task memory bounded.
    """
    # Materialize first: after a `distinct`, Spark could skip the repartition and coalesce the small shuffle partitions.
    users, stats = materialize_with_aggregates(users, "users", users=count("*"))
    num_partitions = max(
        math.ceil(stats["users"] * len(start_dates) / WINDOWS_PER_TASK),
        get_shuffle_partitions(users.sparkSession),
    )
    repartitioned = users.repartition(num_partitions, "user_id")
    with_start_date = repartitioned.withColumn(
        "start_date", explode(array(*map(day_literal, start_dates)))
    )
    windows = with_start_date.withColumn("end_date", date_add("start_date", days - 1))
    return compute_metrics(
        windows,
        warehouse,
        metrics,
        DateBounds(min(start_dates), max(start_dates) + timedelta(days=days - 1)),
    )


def with_features(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    feature_array = expr(
        f"array({', '.join(f'DOUBLE({feature})' for feature in features)})"
    )
    return rows.withColumn("features", array_to_vector(feature_array))


def require_examples(examples: DataFrame) -> DataFrame:
    if examples.isEmpty():
        raise CellgaugeError("there are no examples to learn from")
    return examples


def fit_regression(
    examples: DataFrame,
    features: Sequence[str],
    label: str,
    family: str,
    weight: str = "1",
) -> PipelineModel:
    """Fit a lightly regularized generalized linear model. Training makes several passes over the examples.

    Zero-variance features, such as the promo length of a single campaign, are dropped because they would make
    the solver's equations singular.
    """
    variance_selector = VarianceThresholdSelector(
        outputCol="varying", varianceThreshold=1e-12
    )
    regression = GeneralizedLinearRegression(
        featuresCol="varying",
        weightCol="weight",
        family=family,
        regParam=1e-3,
        tol=1e-4,
    )
    train_df = with_features(require_examples(examples), features)
    train_df = train_df.selectExpr(
        "features", f"DOUBLE({label}) AS label", f"DOUBLE({weight}) AS weight"
    )
    try:
        return Pipeline(stages=[variance_selector, regression]).fit(train_df.persist())
    finally:
        train_df.unpersist()


def predict(
    model: PipelineModel, rows: DataFrame, features: Sequence[str], name: str
) -> DataFrame:
    predictions = model.transform(with_features(rows, features))
    return predictions.drop("features", "varying").withColumnRenamed("prediction", name)
