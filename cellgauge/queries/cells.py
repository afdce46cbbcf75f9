"""Per-cell results and test-versus-control comparisons."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cellgauge.analytics import bootstrap, experiments, results, sketches
from cellgauge.operators import segments
from cellgauge.operators.audience import get_cell_members
from cellgauge.operators.identity import resolve_users
from cellgauge.operators.kpis import RATIOS, get_required_totals
from cellgauge.queries.snapshot import AS_OF, open_snapshot
from cellgauge.sources.warehouse import Warehouse


def promo_buyer_split(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Aggregate boxes and order value per cell and period, split by whether the member ordered in the promotion."""
    audiences, campaigns, warehouse = open_snapshot(spark, folder, as_of)
    return segments.buyer_split(
        get_cell_members(audiences, campaigns), campaigns, warehouse
    )


def response_rates(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Compute the share of each cell's members who took the responder action."""
    audiences, campaigns, warehouse = open_snapshot(spark, folder, as_of)
    return segments.response_rates(
        get_cell_members(audiences, campaigns, "test_group"), campaigns, warehouse
    )


def linked_response_rates(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute response rates after identity resolution, covering lists keyed by prospect id, external id or email."""
    audiences, campaigns, warehouse = open_snapshot(spark, folder, as_of)
    members_df = get_cell_members(
        resolve_users(audiences, warehouse["users"]), campaigns, "test_group"
    )
    return segments.response_rates(members_df, campaigns, warehouse)


def kpi_ratios(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Compute the ten rate and average KPIs per segment and period, as unformatted numbers."""
    audiences, campaigns, warehouse = open_snapshot(spark, folder, as_of)
    total_columns = sorted(
        {total for ratio in RATIOS for total in get_required_totals(ratio)}
    )
    totals_df = segments.segment_totals(
        get_cell_members(audiences, campaigns), campaigns, warehouse, total_columns
    )
    return segments.with_ratios(totals_df).select(
        *segments.SEGMENT, "period_name", *RATIOS
    )


def kpi_period_pivot(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Pivot each cell's order and retention totals by period, for dashboards."""
    audiences, campaigns, warehouse = open_snapshot(spark, folder, as_of)
    total_columns = (
        "total_boxes_ordered",
        "gov",
        "cancelations",
        "total_active_at_end",
    )
    return segments.period_pivot(
        get_cell_members(audiences, campaigns), campaigns, warehouse, total_columns
    )


def label_rollup(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Aggregate promo results over every combination of test group, segment and offer."""
    return results.rollup_by_labels(*open_snapshot(spark, folder, as_of))


def top_spenders_per_cell(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the top ten spenders per cell, to show whether a few accounts dominate its result."""
    return results.get_top_spenders(*open_snapshot(spark, folder, as_of))


def daily_response_curve(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Count cumulative buyers per cell for each day since the campaign started."""
    return results.compute_response_curve(*open_snapshot(spark, folder, as_of))


def approx_spend_quantiles(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the median and upper percentiles of spend per buyer for each cell and period."""
    return sketches.estimate_spend_quantiles(*open_snapshot(spark, folder, as_of))


def last_touch_attribution(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Attribute order value to campaigns by last touch, without double counting users in overlapping promotions."""
    return results.attribute_orders(*open_snapshot(spark, folder, as_of))


def offer_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each offer's conversion funnel: grant, redemption, first order and repeat order."""
    return results.compute_offer_funnel(Warehouse.from_parquet(spark, folder))


def won_subscriber_survival(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Measure time to cancellation for the subscribers acquired by each cell."""
    return results.compute_acquired_subscriber_survival(
        *open_snapshot(spark, folder, as_of)
    )


def response_lift(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Test whether each test cell's response rate differs from that of its control."""
    return experiments.compute_response_lift(*open_snapshot(spark, folder, as_of))


def incremental_order_value(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each test cell's incremental order value over its control per period, with its standard error."""
    return experiments.compute_incremental_value(*open_snapshot(spark, folder, as_of))


def pre_period_balance(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Check pre-campaign covariate balance between each test cell and its control."""
    return experiments.compute_pre_period_balance(*open_snapshot(spark, folder, as_of))


def baseline_adjusted_lift(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each test cell's order-value lift, adjusted for pre-campaign spend using CUPED."""
    return experiments.compute_cuped_lift(*open_snapshot(spark, folder, as_of))


def bootstrap_aov_lift(
    spark: SparkSession, folder: str, as_of: date = AS_OF, seed: int = 0
) -> DataFrame:
    """Compute each test cell's lift in average order value, with a 95% bootstrap confidence interval."""
    return bootstrap.aov_lift(*open_snapshot(spark, folder, as_of), seed=seed)
