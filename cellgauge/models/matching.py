"""Lift estimation for campaigns that were sent without a control cell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    count,
    inline,
    lit,
    struct,
)

from cellgauge.functions.dates import day_literal
from cellgauge.models.features import profile
from cellgauge.operators.audience import CELL_KEYS, get_cell_members
from cellgauge.operators.campaigns import Campaigns
from cellgauge.operators.identity import get_known_user_ids
from cellgauge.operators.metrics import compute_metrics
from cellgauge.operators.settings import PROMO_PERIOD
from cellgauge.runtime import broadcast_if_small, by_user, collect_small, materialize
from cellgauge.sources.warehouse import Warehouse

# Lower edges of the bins used to match users. The top spend bin isolates outliers.
COVARIATE_BIN_EDGES = {
    "active_before": (1,),
    "lifetime_boxes": (1, 4, 16),
    "boxes_56d": (1, 3, 5, 7),
    "gov_56d": (100, 200, 300, 450, 600, 800, 2000),
    "days_since_last_box": (8, 29, 91),
}

_WINDOW_KEYS = ["start_date", "end_date"]
# Per-user contributions to a stratum. They are additive, so a campaign's audience can be subtracted from a shared pool.
_SUM_EXPRESSIONS = dict(
    n="1",
    buyers="INT(total_boxes_ordered > 0)",
    gov="gov",
    squares="pow(gov, 2)",
    before="gov_56d",
)


def compute_matched_lift(
    audiences: DataFrame, campaigns: Campaigns, warehouse: Warehouse
) -> DataFrame:
    """Estimate promo lift against similar uncontacted users for each cell of each campaign without a control.

    Uses coarsened exact matching (Iacus, King and Porro, 2012). Users are stratified by their pre-campaign history,
    and each member is compared with the mean of all users in the same stratum who are neither in the campaign's
    audience nor in a test cell of an overlapping promotion. No user pairs are generated.
    Unmatched members are counted in `members` but excluded from `matched_members` and the estimates.
    `baseline_gap` is the residual difference in spend over the preceding eight weeks. Like any matching method,
    this cannot correct for unobserved confounders.
    """
    strata = materialize(
        _aggregate_strata(audiences, campaigns, warehouse).selectExpr(
            *CELL_KEYS,
            "profile",
            "n",
            "buyers / n AS order_rate",
            "DOUBLE(gov) / n AS gov",
            "greatest(try_divide(squares - pow(gov, 2) / n, n - 1), 0) AS variance",
            "DOUBLE(before) / n AS baseline",
        ),
        "strata",
    )
    treated = strata.filter("target_name IS NOT NULL").alias("t")
    comparison = strata.filter("target_name IS NULL").alias("c")

    def matched_mean(expr: str) -> str:
        return f"sum(t.n * ({expr})) FILTER (WHERE c.n > 0) / sum(t.n) FILTER (WHERE c.n > 0)"

    total_lift_std_error = "sqrt(sum(t.variance * t.n + c.variance / c.n * t.n * t.n))"
    return (
        treated.join(comparison, ["campaign", "profile"], "left")
        .groupBy("campaign", "t.target_name")
        .agg(
            F.expr("sum(t.n) AS members"),
            F.expr("sum(IF(c.n > 0, t.n, 0)) AS matched_members"),
            F.expr("coalesce(sum(c.n), 0) AS comparison_users"),
            F.expr(f"{matched_mean('t.order_rate')} AS member_order_rate"),
            F.expr(f"{matched_mean('c.order_rate')} AS matched_order_rate"),
            F.expr(f"{matched_mean('t.order_rate - c.order_rate')} AS order_rate_lift"),
            F.expr(f"{matched_mean('t.gov')} AS member_mean_gov"),
            F.expr(f"{matched_mean('c.gov')} AS matched_mean_gov"),
            F.expr(f"{matched_mean('t.gov - c.gov')} AS gov_lift_per_user"),
            F.expr(
                f"{total_lift_std_error} / sum(t.n) FILTER (WHERE c.n > 0) AS std_error"
            ),
            F.expr(f"{matched_mean('t.baseline - c.baseline')} AS baseline_gap"),
        )
    )


def _aggregate_strata(
    audiences: DataFrame, campaigns: Campaigns, warehouse: Warehouse
) -> DataFrame:
    """Sum metrics by profile for each cell without a control, and for its campaign's comparison group (null target)."""
    promos = campaigns.periods(PROMO_PERIOD).select("campaign", *_WINDOW_KEYS)
    control_cells = campaigns.cells.filter("test_group = 'Control'")
    uncontrolled_promos = broadcast_if_small(
        promos.join(control_cells, "campaign", "left_anti")
    )
    members = get_cell_members(audiences, campaigns, "test_group")
    treatments = members.filter("test_group = 'Test'").join(promos, "campaign")
    members = members.join(uncontrolled_promos, "campaign")
    user_metrics = _compute_user_metrics(
        members, treatments, uncontrolled_promos, campaigns, warehouse
    )

    def sum_by_profile(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys, "profile").agg(
            *(F.sum(name).alias(name) for name in _SUM_EXPRESSIONS)
        )

    audience_users = (
        audiences.select("user_id", "campaign")
        .distinct()
        .join(uncontrolled_promos, "campaign")
    )
    pool_sums = (
        sum_by_profile(user_metrics.filter("comparable"), *_WINDOW_KEYS)
        .join(uncontrolled_promos, _WINDOW_KEYS)
        .drop(*_WINDOW_KEYS)
    )
    audience_sums = sum_by_profile(
        audience_users.join(
            user_metrics.filter("comparable"), ["user_id", *_WINDOW_KEYS]
        ),
        "campaign",
    )
    signed_sums = pool_sums.unionByName(
        audience_sums.withColumns({name: -col(name) for name in _SUM_EXPRESSIONS})
    )
    cell_sums = sum_by_profile(
        members.join(user_metrics, ["user_id", *_WINDOW_KEYS]), *CELL_KEYS
    )
    return cell_sums.unionByName(
        sum_by_profile(signed_sums, "campaign").filter("n > 0"),
        allowMissingColumns=True,
    )


def _compute_user_metrics(
    members: DataFrame,
    treatments: DataFrame,
    promos: DataFrame,
    campaigns: Campaigns,
    warehouse: Warehouse,
) -> DataFrame:
    """Compute metrics for members and untreated users once per distinct window, even if campaigns share a window."""
    date_ranges = {
        (promo.start_date, promo.end_date)
        for promo in collect_small(promos, "campaigns")
    }
    windows = array(
        *(struct(*map(day_literal, date_range)) for date_range in sorted(date_ranges))
    )
    window = struct(*_WINDOW_KEYS)
    window_sets = [
        collect_set(name).alias(name) for name in ("member_in", "treated_in")
    ]
    user_windows = (
        get_known_user_ids(warehouse["users"])
        .withColumn("known", lit(True))
        .unionByName(
            members.select("user_id", window.alias("member_in")),
            allowMissingColumns=True,
        )
        .unionByName(
            treatments.select("user_id", window.alias("treated_in")),
            allowMissingColumns=True,
        )
        .transform(by_user)
        .groupBy("user_id")
        .agg(count("known").alias("known"), *window_sets)
        .select(
            "*", inline(windows.cast("array<struct<start_date: date, end_date: date>>"))
        )
    )
    overlaps_treatment = "exists(treated_in, run -> greatest(run.start_date, start_date) <= least(run.end_date, end_date))"
    eligible = user_windows.withColumn(
        "comparable", F.expr(f"known > 0 AND NOT {overlaps_treatment}")
    )
    eligible = eligible.filter(col("comparable") | array_contains("member_in", window))
    metrics = [*COVARIATE_BIN_EDGES, "total_boxes_ordered", "gov"]
    user_metrics = compute_metrics(
        eligible.select("user_id", *_WINDOW_KEYS, "comparable"),
        warehouse,
        metrics,
        campaigns.span(PROMO_PERIOD),
    )
    sum_columns = [F.expr(expr).alias(name) for name, expr in _SUM_EXPRESSIONS.items()]
    return materialize(
        user_metrics.select(
            "user_id",
            *_WINDOW_KEYS,
            "comparable",
            profile(COVARIATE_BIN_EDGES).alias("profile"),
            *sum_columns,
        ),
        "people",
    )
