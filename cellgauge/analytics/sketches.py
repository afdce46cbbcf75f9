"""Approximate aggregations using fixed-size mergeable sketches, where exact results would need a full shuffle."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    unix_date,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from cellgauge.functions.dates import local_day
from cellgauge.functions.facts import APP_PLATFORMS, WEB
from cellgauge.operators.audience import (
    CELL_KEYS,
    get_cell_members,
    filter_valid_audience_rows,
)
from cellgauge.operators.campaigns import Campaigns, filter_by_campaigns
from cellgauge.operators.metrics import measure_members
from cellgauge.sources.schemas import DATE, TEXT, USER_ID_COLUMNS, build_schema
from cellgauge.sources.stored import StoredTable
from cellgauge.sources.warehouse import Warehouse

# A HyperLogLog sketch with 2^14 registers takes 16 kB and has a standard error of 0.8%.
HLL_PRECISION = 14
HEAVY_HITTER_SOURCES = ("track_events", "boxes", "referral_invites")


def get_reach_store(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(
        spark, path, build_schema(campaign=TEXT, start_date=DATE, users=BinaryType())
    )


def build_reach_sketches(audiences: DataFrame, campaigns: Campaigns) -> DataFrame:
    """Build an HLL sketch (`users`) of the members of each campaign that has periods. Duplicates have no effect."""
    sketches = (
        filter_valid_audience_rows(audiences, campaigns)
        .groupBy("campaign")
        .agg(hll_sketch_agg("user_id", HLL_PRECISION).alias("users"))
    )
    return sketches.join(campaigns.calendar, "campaign").select(
        "campaign", "start_date", "users"
    )


def cumulative_reach(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per campaign and cumulatively by start date. Reads one sketch per campaign."""
    cumulative_sketch = hll_union_agg("users").over(
        Window.orderBy("start_date", "campaign")
    )
    return sketches.select(
        "campaign",
        "start_date",
        hll_sketch_estimate("users").alias("reach"),
        hll_sketch_estimate(cumulative_sketch).alias("cumulative_reach"),
    )


def estimate_combined_reach(sketches: DataFrame, campaigns: Collection[str]) -> int:
    """Estimate the number of distinct users across the given campaigns."""
    selected_sketches = filter_by_campaigns(sketches, campaigns)
    return selected_sketches.agg(hll_sketch_estimate(hll_union_agg("users"))).first()[0]


def estimate_rolling_visitors(events: DataFrame) -> DataFrame:
    """Estimate daily and trailing 28-day distinct visitors per platform, by the local date of `received_at`."""
    platform = col("platform")
    visitor_id = when(platform == WEB, col("user_id").cast("string")).when(
        platform.isin(*APP_PLATFORMS), col("external_user_id")
    )
    # HLL sketches ignore empty strings, so hash the visitor IDs first.
    daily_sketches = (
        events.filter(visitor_id.isNotNull())
        .groupBy("platform", local_day("received_at").alias("local_day"))
        .agg(hll_sketch_agg(xxhash64(visitor_id), HLL_PRECISION).alias("visitors"))
    )
    window_28d = (
        Window.partitionBy("platform")
        .orderBy(unix_date("local_day"))
        .rangeBetween(-27, 0)
    )
    return daily_sketches.select(
        "platform",
        "local_day",
        hll_sketch_estimate("visitors").alias("daily_visitors"),
        hll_sketch_estimate(hll_union_agg("visitors").over(window_28d)).alias(
            "visitors_28d"
        ),
    )


def estimate_spend_quantiles(
    audiences: DataFrame, campaigns: Campaigns, warehouse: Warehouse
) -> DataFrame:
    """Estimate p50, p90 and p99 spend per buyer for each cell and period, with a rank error of at most 0.01%."""
    return (
        measure_members(
            get_cell_members(audiences, campaigns),
            campaigns,
            warehouse,
            ["total_boxes_ordered", "gov"],
        )
        .filter("total_boxes_ordered > 0")
        .groupBy(*CELL_KEYS, "period_name")
        .agg(
            count("*").alias("buyers"),
            percentile_approx("gov", [0.5, 0.9, 0.99], 10_000).alias("spend"),
        )
        .selectExpr(
            "* EXCEPT (spend)", "spend[0] AS p50", "spend[1] AS p90", "spend[2] AS p99"
        )
    )


def find_heavy_hitters(warehouse: Warehouse, min_share: float = 0.001) -> DataFrame:
    """Find users who account for at least `min_share` of a source's rows, using a frequent-items sketch per source.

    The count error is at most a tenth of that share, so a few users just below it may also be returned.
    """
    share_threshold = 0.85 * min_share
    top_k = round(2 / min_share)
    max_items_tracked = round(35 / min_share)

    def estimate_top_users(source: str) -> DataFrame:
        users = (
            warehouse[source]
            .selectExpr(f"{USER_ID_COLUMNS[source]} AS user_id")
            .dropna()
        )
        top_k_df = users.selectExpr(
            "count(*) AS source_rows",
            f"approx_top_k(user_id, {top_k}, {max_items_tracked}) AS top",
        )
        return top_k_df.selectExpr(
            f"'{source}' AS source",
            "inline(top) AS (user_id, estimated_rows)",
            "source_rows",
        )

    candidates = reduce(DataFrame.union, map(estimate_top_users, HEAVY_HITTER_SOURCES))
    return candidates.filter(
        col("estimated_rows") >= share_threshold * col("source_rows")
    )
