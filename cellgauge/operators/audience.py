"""Derive cell membership from audience lists."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cellgauge.operators.campaigns import Campaigns
from cellgauge.sources.schemas import OTHER_LABEL_COLUMNS

CELL_KEYS = ["campaign", "target_name"]


def with_cell_labels(df: DataFrame, campaigns: Campaigns, *labels: str) -> DataFrame:
    """Join the given cell label columns (default: all) onto `df`. Rows whose target is not in a template are dropped."""
    return df.join(
        campaigns.cells.select(*CELL_KEYS, *(labels or OTHER_LABEL_COLUMNS)), CELL_KEYS
    )


def get_cell_members(
    audiences: DataFrame, campaigns: Campaigns, *labels: str
) -> DataFrame:
    """Return one row per cell and user, with the given labels. Recipients without a user id are excluded."""
    # Put user_id first so that downstream sorts on this key rarely need to compare the name strings.
    members = (
        filter_valid_audience_rows(audiences, campaigns)
        .select("user_id", *CELL_KEYS)
        .distinct()
        .select(*CELL_KEYS, "user_id")
    )
    return with_cell_labels(members, campaigns, *labels) if labels else members


def get_campaign_users(audiences: DataFrame, campaigns: Campaigns) -> DataFrame:
    """Return the distinct `(campaign, user_id)` pairs across all cells."""
    return (
        filter_valid_audience_rows(audiences, campaigns)
        .select("campaign", "user_id")
        .distinct()
    )


def filter_valid_audience_rows(audiences: DataFrame, campaigns: Campaigns) -> DataFrame:
    """Keep audience rows that have a user id and a target defined in the template. Does not deduplicate."""
    return audiences.filter("user_id IS NOT NULL").join(
        campaigns.templates.select(*CELL_KEYS), CELL_KEYS, "left_semi"
    )
