"""Flag members who redeemed their cell's offer or mass discount, regardless of the redemption date."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, collect_set, struct

from cellgauge.operators.audience import CELL_KEYS
from cellgauge.operators.campaigns import Campaigns
from cellgauge.runtime import by_user
from cellgauge.sources.warehouse import Warehouse

# Join keys that match a redemption to a cell's promotion. `_offer` is an empty string for the discount route.
_REDEMPTION_KEYS = ("_route", "_offer", "_discount")


def with_redemption(
    members: DataFrame, campaigns: Campaigns, warehouse: Warehouse
) -> DataFrame:
    """Add `offer_redeemed` to cell members. Source tables are read only for routes that a campaign uses."""
    cells = campaigns.cells
    redeemer_dfs = [
        get_redeemers(warehouse)
        for route, get_redeemers in _REDEEMERS_BY_ROUTE.items()
        if not cells.filter(f"route = '{route}'").isEmpty()
    ]
    if not redeemer_dfs:
        return members.selectExpr("*", "false AS offer_redeemed")
    promotions = cells.selectExpr(
        *CELL_KEYS,
        "route",
        "IF(route = 'offer', offer_campaign_name, '')",
        "discount_name",
    )
    promotions = promotions.toDF(*CELL_KEYS, *_REDEMPTION_KEYS)
    promotion_key = struct(*_REDEMPTION_KEYS)
    # Each user's set has at most one entry per cell. The join keeps members partitioned by user for metric aggregation.
    redemptions = (
        reduce(DataFrame.union, redeemer_dfs)
        .toDF("user_id", *_REDEMPTION_KEYS)
        .join(promotions, list(_REDEMPTION_KEYS), "left_semi")
    )
    user_redemptions = redemptions.groupBy("user_id").agg(
        collect_set(promotion_key).alias("_redeemed")
    )
    joined = by_user(members.join(promotions, CELL_KEYS, "left")).join(
        user_redemptions, "user_id", "left"
    )
    return joined.select(
        *members.columns,
        array_contains("_redeemed", promotion_key)
        .eqNullSafe(True)
        .alias("offer_redeemed"),
    )


def _get_offer_redeemers(warehouse: Warehouse) -> DataFrame:
    redeemed_offers = warehouse["offers"].filter("offer_redeemed_at IS NOT NULL")
    return redeemed_offers.selectExpr(
        "internal_user_id", "'offer'", "offer_campaign_name", "discount_name"
    )


def _get_discount_redeemers(warehouse: Warehouse) -> DataFrame:
    # A promotion ID can collide with another user's discount ID, so the join key must include the user.
    redemptions = warehouse["discount_redemptions"].selectExpr(
        "internal_user_id AS user_id", "discount_or_promo_id AS id"
    )
    redeemed_discounts = warehouse["user_discounts"].join(
        redemptions.distinct(), ["id", "user_id"], "left_semi"
    )
    return redeemed_discounts.selectExpr(
        "user_id", "'discount'", "'' AS offer", "discount_name"
    )


_REDEEMERS_BY_ROUTE = {
    "offer": _get_offer_redeemers,
    "discount": _get_discount_redeemers,
}
