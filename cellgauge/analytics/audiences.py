"""Audience quality checks: attrition before measurement, and overlap between cells and campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from cellgauge.operators.audience import CELL_KEYS, get_campaign_users, get_cell_members
from cellgauge.operators.campaigns import Campaigns
from cellgauge.operators.identity import get_known_user_ids
from cellgauge.operators.settings import PROMO_PERIOD


def compute_audience_attrition(
    audiences: DataFrame, campaigns: Campaigns, users: DataFrame
) -> DataFrame:
    """Count rows, null user IDs, duplicates and unknown users for each target in the audience lists or templates."""
    listing_counts = audiences.groupBy(*CELL_KEYS, "user_id").agg(
        count("*").alias("listings")
    )
    flagged_listings = listing_counts.join(
        get_known_user_ids(users).selectExpr("user_id", "true AS known"),
        "user_id",
        "left",
    )
    template_cells = campaigns.templates.filter("target_name IS NOT NULL").selectExpr(
        *CELL_KEYS, "0L AS listings"
    )
    return (
        flagged_listings.unionByName(template_cells, allowMissingColumns=True)
        .groupBy(*CELL_KEYS)
        .agg(
            expr("bool_or(listings = 0) AS in_template"),
            expr("sum(listings) AS list_rows"),
            expr("sum(IF(user_id IS NULL, listings, 0)) AS rows_without_user"),
            expr("sum(IF(user_id IS NULL, 0, listings - 1)) AS repeated_rows"),
            expr("count(user_id) AS distinct_users"),
            expr("count_if(user_id IS NOT NULL AND known IS NULL) AS unknown_users"),
        )
    )


def find_contaminated_users(audiences: DataFrame, campaigns: Campaigns) -> DataFrame:
    """Return users assigned to multiple cells of the same campaign, along with those cells."""
    return (
        get_cell_members(audiences, campaigns, "test_group")
        .groupBy("campaign", "user_id")
        .agg(
            expr("count(*) AS cell_count"),
            expr("sort_array(collect_list(target_name)) AS target_names"),
            expr(
                "bool_or(test_group <=> 'Test') AND bool_or(test_group <=> 'Control') AS in_test_and_control"
            ),
        )
        .filter("cell_count > 1")
    )


def compute_campaign_overlap(audiences: DataFrame, campaigns: Campaigns) -> DataFrame:
    """Compute the shared user count and Jaccard similarity for each pair of overlapping campaigns.

    Users are pre-aggregated by campaign combination, so pairs are generated once per combination
    rather than once per user.
    """
    combinations = (
        get_campaign_users(audiences, campaigns)
        .groupBy("user_id")
        .agg(expr("sort_array(collect_list(campaign)) AS combination"))
        .groupBy("combination")
        .count()
        .selectExpr("*", "explode(combination) AS campaign")
    )
    campaign_sizes = combinations.groupBy("campaign").agg(F.sum("count"))
    return (
        combinations.selectExpr(
            "campaign AS campaign_a",
            "explode(filter(combination, c -> c > campaign)) AS campaign_b",
            "count",
        )
        .groupBy("campaign_a", "campaign_b")
        .agg(F.sum("count").alias("shared_users"))
        .join(campaign_sizes.toDF("campaign_a", "users_a"), "campaign_a")
        .join(campaign_sizes.toDF("campaign_b", "users_b"), "campaign_b")
        .select("campaign_a", "campaign_b", "users_a", "users_b", "shared_users")
        .withColumn(
            "jaccard", expr("shared_users / (users_a + users_b - shared_users)")
        )
    )


def compute_control_exposure(audiences: DataFrame, campaigns: Campaigns) -> DataFrame:
    """Count each control cell's members who were treated by another campaign during the cell's promo period."""
    promo_periods = campaigns.periods(PROMO_PERIOD).select(
        "campaign", "start_date", "end_date"
    )
    treatment_expr = (
        "IF(test_group = 'Test', struct(campaign, start_date, end_date), NULL)"
    )
    overlap_condition = "t.campaign <> campaign AND greatest(t.start_date, start_date) <= least(t.end_date, end_date)"
    return (
        get_cell_members(audiences, campaigns, "test_group")
        .join(promo_periods, "campaign")
        .selectExpr(
            "*",
            f"collect_set({treatment_expr}) OVER (PARTITION BY user_id) AS treatments",
        )
        .filter("test_group = 'Control'")
        .selectExpr(
            *CELL_KEYS,
            f"size(filter(treatments, t -> {overlap_condition})) AS exposures",
        )
        .groupBy(*CELL_KEYS)
        .agg(
            expr("count(*) AS members"),
            expr("count_if(exposures > 0) AS exposed_members"),
            expr("count_if(exposures > 0) / count(*) AS exposed_share"),
            expr("BIGINT(max(exposures)) AS most_exposures"),
        )
    )
