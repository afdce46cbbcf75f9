"""Audience membership and quality, identity resolution, and send lists for new campaigns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cellgauge.analytics import audiences as quality
from cellgauge.analytics import households, sketches, targeting
from cellgauge.operators import identity
from cellgauge.operators.audience import get_cell_members
from cellgauge.queries.snapshot import AS_OF, open_snapshot, open_table
from cellgauge.runtime import materialize, create_scratch_folder
from cellgauge.sources.schemas import OTHER_LABEL_COLUMNS
from cellgauge.sources.send_lists import write_send_lists
from cellgauge.sources.warehouse import Warehouse


def campaign_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per cell and listed user, with the cell's labels."""
    audiences, campaigns, _ = open_snapshot(spark, folder)
    return get_cell_members(audiences, campaigns, *OTHER_LABEL_COLUMNS)


def audience_attrition(spark: SparkSession, folder: str) -> DataFrame:
    """Count the recipients dropped from each cell due to missing ids, duplicates and unknown targets."""
    audiences, campaigns, warehouse = open_snapshot(spark, folder)
    return quality.compute_audience_attrition(audiences, campaigns, warehouse["users"])


def identity_match_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the account match rate of each identifier type per campaign."""
    return identity.compute_match_rates(
        open_table(spark, folder, "audiences"), open_table(spark, folder, "users")
    )


def recover_unresolved_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve missing user ids by matching on each of the recipient's other identifiers."""
    return identity.recover_users(
        open_table(spark, folder, "audiences"), open_table(spark, folder, "users")
    )


def cell_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find users assigned to multiple cells of the same campaign, which biases comparisons between its cells."""
    audiences, campaigns, _ = open_snapshot(spark, folder)
    return quality.find_contaminated_users(audiences, campaigns)


def campaign_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the users shared by each pair of campaigns."""
    audiences, campaigns, _ = open_snapshot(spark, folder)
    return quality.compute_campaign_overlap(audiences, campaigns)


def control_exposure(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Count the control members who were treated by a concurrent campaign."""
    audiences, campaigns, _ = open_snapshot(spark, folder, as_of)
    return quality.compute_control_exposure(audiences, campaigns)


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster accounts linked directly or transitively by a shared email, prospect id or external id."""
    return households.build_identity_clusters(open_table(spark, folder, "users"))


def household_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per campaign, the control members who share a household with a test member."""
    audiences, campaigns, warehouse = open_snapshot(spark, folder)
    return households.compute_household_leakage(
        audiences, campaigns, warehouse["users"]
    )


def approx_campaign_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate per-campaign and cumulative distinct user counts from stored sketches."""
    audiences, campaigns, _ = open_snapshot(spark, folder)
    store = sketches.get_reach_store(spark, create_scratch_folder(spark, "reach"))
    store.replace(sketches.build_reach_sketches(audiences, campaigns))
    return sketches.cumulative_reach(store.read())


def winback_list_selection(
    spark: SparkSession, folder: str, as_of: date = AS_OF, lists: str | None = None
) -> DataFrame:
    """Select lapsed buyers with no recent contact, and write them as a send list to the new folder `lists`."""
    candidates_df = materialize(
        targeting.find_winback_candidates(*open_snapshot(spark, folder, as_of)),
        "winback",
    )
    send_list_df = candidates_df.selectExpr(
        "*", "'Test' AS test_group", "'Winback' AS target_name"
    )
    write_send_lists(
        send_list_df, lists or f"{create_scratch_folder(spark, 'lists')}/Winback"
    )
    return candidates_df


def stratified_holdout_split(
    spark: SparkSession, folder: str, seed: int = 0, lists: str | None = None
) -> DataFrame:
    """Split all users with a 10% holdout per order-history stratum, and write send lists to the new folder `lists`."""
    split_df = materialize(
        targeting.assign_stratified_holdout(
            Warehouse.from_parquet(spark, folder), seed
        ),
        "split",
    )
    send_list_df = split_df.selectExpr(
        "*", "concat(stratum, ' boxes ', test_group) AS target_name"
    )
    write_send_lists(
        send_list_df, lists or f"{create_scratch_folder(spark, 'lists')}/Split"
    )
    return split_df
