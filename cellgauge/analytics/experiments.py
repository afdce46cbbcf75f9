"""Test vs. control comparisons.

Each test cell is compared with the pooled control cells of the same campaign and `segment_group`. Users
assigned to multiple cells of a campaign are excluded from both groups. Each group, or *arm*, is aggregated
to a few summary statistics first, so only those aggregate rows need to be paired.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct, when

from cellgauge.operators.audience import CELL_KEYS, get_cell_members, with_cell_labels
from cellgauge.operators.campaigns import Campaigns
from cellgauge.operators.metrics import measure_members
from cellgauge.operators.segments import label_responders
from cellgauge.operators.settings import PROMO_PERIOD
from cellgauge.runtime import by_user
from cellgauge.sources.warehouse import Warehouse

# `test_cell` is the target name for a test arm, and null for the pooled control.
ARM_KEYS = ["campaign", "segment_group", "test_cell"]
BALANCE_METRICS = ("lifetime_boxes", "boxes_56d", "gov_56d", "active_before")
Z_95 = 1.96


def get_arm_members(audiences: DataFrame, campaigns: Campaigns) -> DataFrame:
    """Return test and control members assigned to exactly one cell of their campaign, with their arm keys."""
    single_cell_members = (
        get_cell_members(audiences, campaigns)
        .transform(by_user)
        .selectExpr("*", "count(*) OVER (PARTITION BY user_id, campaign) AS cells")
        .filter("cells = 1")
    )
    return (
        with_cell_labels(single_cell_members, campaigns, "test_group", "segment_group")
        .filter("test_group IN ('Test', 'Control')")
        .selectExpr(
            *CELL_KEYS,
            "user_id",
            "segment_group",
            "IF(test_group = 'Test', target_name, NULL) AS test_cell",
        )
    )


def join_test_and_control(arm_stats: DataFrame, *group_cols: str) -> DataFrame:
    """Pair each test arm with its control within `group_cols`, returning `test` and `control` structs per test cell."""
    stats_struct = struct(*arm_stats.drop(*ARM_KEYS, *group_cols).columns)
    control_stats = F.max(when(col("test_cell").isNull(), stats_struct))
    return arm_stats.select(
        "campaign",
        col("test_cell").alias("target_name"),
        *group_cols,
        stats_struct.alias("test"),
        control_stats.over(
            Window.partitionBy("campaign", "segment_group", *group_cols)
        ).alias("control"),
    ).filter("target_name IS NOT NULL AND control IS NOT NULL")


def compute_response_lift(
    audiences: DataFrame, campaigns: Campaigns, warehouse: Warehouse
) -> DataFrame:
    """Compute the response rate lift, with the pooled two-proportion z-score and a 95% margin of error."""
    labeled_members = label_responders(
        get_arm_members(audiences, campaigns), campaigns, warehouse, period=PROMO_PERIOD
    )
    arm_stats = labeled_members.groupBy(*ARM_KEYS).agg(
        expr("count(*) AS n"),
        expr("count_if(responder) AS hits"),
        expr("count_if(responder) / count(*) AS p"),
    )
    pooled_stats = join_test_and_control(arm_stats).withColumn(
        "pooled", expr("(test.hits + control.hits) / (test.n + control.n)")
    )
    return pooled_stats.selectExpr(
        *CELL_KEYS,
        "test.n AS test_users",
        "control.n AS control_users",
        "test.p AS test_rate",
        "control.p AS control_rate",
        "test.p - control.p AS lift",
        "try_divide(test.p - control.p, sqrt(pooled * (1 - pooled) * (1 / test.n + 1 / control.n))) AS z_score",
        f"{Z_95} * sqrt(test.p * (1 - test.p) / test.n + control.p * (1 - control.p) / control.n) AS margin_95",
    )


def compute_incremental_value(
    audiences: DataFrame, campaigns: Campaigns, warehouse: Warehouse
) -> DataFrame:
    """Compute incremental order value for each period, per user and in total, with Welch's standard error."""
    member_metrics = measure_members(
        get_arm_members(audiences, campaigns), campaigns, warehouse, ["gov"]
    )
    return _compare_means(member_metrics, "gov", "period_name").selectExpr(
        *CELL_KEYS,
        "period_name",
        "test.n AS test_users",
        "control.n AS control_users",
        "test.mean AS test_mean",
        "control.mean AS control_mean",
        "test.mean - control.mean AS lift_per_user",
        "(test.mean - control.mean) * test.n AS incremental_gov",
        "sqrt(test.variance / test.n + control.variance / control.n) AS std_error",
    )


def compute_pre_period_balance(
    audiences: DataFrame, campaigns: Campaigns, warehouse: Warehouse
) -> DataFrame:
    """Compute standardized mean differences of pre-campaign metrics. Magnitudes above about 0.1 indicate imbalance."""
    member_metrics = measure_members(
        get_arm_members(audiences, campaigns),
        campaigns,
        warehouse,
        BALANCE_METRICS,
        PROMO_PERIOD,
    )
    decimal_metrics = member_metrics.selectExpr(
        *ARM_KEYS,
        *(f"CAST({name} AS DECIMAL(28, 2)) AS {name}" for name in BALANCE_METRICS),
    )
    return _compare_means(
        decimal_metrics.unpivot(ARM_KEYS, None, "measure", "value"), "value", "measure"
    ).selectExpr(
        *CELL_KEYS,
        "measure",
        "test.mean AS test_mean",
        "control.mean AS control_mean",
        "try_divide(test.mean - control.mean, sqrt((test.variance + control.variance) / 2)) AS std_difference",
    )


def compute_cuped_lift(
    audiences: DataFrame, campaigns: Campaigns, warehouse: Warehouse
) -> DataFrame:
    """Compute the promo-period order value lift, adjusted for spend in the preceding eight weeks.

    This is the CUPED estimator of Deng et al. (2013); `theta` is fitted on both arms pooled.
    """
    member_metrics = measure_members(
        get_arm_members(audiences, campaigns),
        campaigns,
        warehouse,
        ["gov_56d", "gov"],
        PROMO_PERIOD,
    )
    arm_stats = (
        member_metrics.selectExpr(*ARM_KEYS, "gov_56d AS x", "gov AS y")
        .groupBy(*ARM_KEYS)
        .agg(
            expr("count(*) AS n"),
            expr(
                "struct(DOUBLE(sum(x)) / count(*) AS mean, min(x) AS low, max(x) AS high) AS x"
            ),
            expr(
                "struct(DOUBLE(sum(y)) / count(*) AS mean, min(y) AS low, max(y) AS high) AS y"
            ),
            expr("regr_sxx(y, x) AS xx"),
            expr("regr_sxy(y, x) AS xy"),
            expr("regr_syy(y, x) AS yy"),
        )
    )
    mean_diffs = join_test_and_control(arm_stats).selectExpr(
        "*",
        "test.x.mean - control.x.mean AS x_gap",
        "test.y.mean - control.y.mean AS y_gap",
        "test.n / (test.n + control.n) * control.n AS gap_weight",
    )
    # Pooled sums of squares and cross-products are the within-arm sums plus a between-arm term.
    pooled_stats = mean_diffs.selectExpr(
        "*",
        "test.xx + control.xx + gap_weight * x_gap * x_gap AS xx",
        "test.xy + control.xy + gap_weight * x_gap * y_gap AS xy",
        "test.yy + control.yy + gap_weight * y_gap * y_gap AS yy",
        "least(test.x.low, control.x.low) < greatest(test.x.high, control.x.high) AS x_varies",
        "least(test.y.low, control.y.low) < greatest(test.y.high, control.y.high) AS y_varies",
    )
    return pooled_stats.withColumn(
        "theta", expr("IF(x_varies, xy / xx, 0)")
    ).selectExpr(
        *CELL_KEYS,
        "theta",
        "IF(x_varies AND y_varies, xy * xy / (xx * yy), 0) AS variance_explained",
        "y_gap AS raw_lift",
        "y_gap - theta * x_gap AS adjusted_lift",
    )


def _compare_means(df: DataFrame, value_col: str, *group_cols: str) -> DataFrame:
    # Floating-point error can give a constant column a tiny nonzero variance, so detect constants with min and max.
    variance_expr = f"CASE WHEN min({value_col}) < max({value_col}) THEN var_samp({value_col}) WHEN count(*) > 1 THEN 0 END"
    arm_stats = df.groupBy(*ARM_KEYS, *group_cols).agg(
        expr("count(*) AS n"),
        expr(f"DOUBLE(sum({value_col})) / count(*) AS mean"),
        expr(f"{variance_expr} AS variance"),
    )
    return join_test_and_control(arm_stats, *group_cols)
