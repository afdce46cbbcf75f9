"""Lookalike audiences of users who resemble a campaign's responders."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, pmod, xxhash64

from cellgauge.models.features import profile, build_user_snapshots
from cellgauge.operators.audience import get_cell_members
from cellgauge.operators.campaigns import Campaigns
from cellgauge.operators.identity import get_known_user_ids
from cellgauge.operators.segments import label_responders
from cellgauge.operators.settings import PROMO_PERIOD
from cellgauge.runtime import broadcast_if_small, run_in_parallel, materialize
from cellgauge.sources.warehouse import Warehouse

# The metrics used to compare users, with the lower edges of their bins.
PROFILE_BIN_EDGES = {
    "active_before": (1,),
    "lifetime_boxes": (1, 4, 16),
    "boxes_56d": (1, 3, 6),
    "days_since_last_box": (8, 29, 91),
    "earlier_cancelations": (1, 2),
    "web_days_28d": (1, 3),
    "app_days_28d": (1,),
    "earlier_invites": (1,),
    "earlier_gift_cards": (1,),
}
# Prior strength, as a pseudo-count of responders, for smoothing toward the overall user distribution.
PRIOR_RESPONDERS = 20
DEFAULT_AUDIENCE_SHARE = 0.05


def build_lookalike_audiences(
    audiences: DataFrame,
    campaigns: Campaigns,
    warehouse: Warehouse,
    share: float = DEFAULT_AUDIENCE_SHARE,
    seed: int = 0,
) -> DataFrame:
    """For each campaign with responders, return roughly the top `share` of users outside its audience, with a `score`.

    Current user profiles are compared with the responders' pre-campaign profiles. The score is the naive Bayes
    log-likelihood ratio over binned metrics. Only users with a positive score, who are more similar to the
    responders than to the overall user base, are returned. Users in the same bins share a score, so scoring and
    ranking run on profiles rather than individual users. The profile at the selection boundary is sampled by a
    seeded hash of the user.
    """
    snapshot_date = campaigns.as_of + timedelta(days=1)
    snapshots = build_user_snapshots(
        get_known_user_ids(warehouse["users"]),
        warehouse,
        [snapshot_date],
        1,
        PROFILE_BIN_EDGES,
    )
    members = label_responders(
        get_cell_members(audiences, campaigns),
        campaigns,
        warehouse,
        PROFILE_BIN_EDGES,
        PROMO_PERIOD,
    )
    responders = (
        members.filter("responder")
        .select("campaign", "user_id", profile(PROFILE_BIN_EDGES).alias("profile"))
        .distinct()
    )
    user_profiles, responder_counts = run_in_parallel(
        warehouse.spark,
        lambda df: materialize(df, "profiles"),
        [
            snapshots.select("user_id", profile(PROFILE_BIN_EDGES).alias("profile")),
            responders.groupBy("campaign", "profile").count(),
        ],
    )
    profile_counts = broadcast_if_small(
        user_profiles.groupBy("profile").agg(count("*").alias("users"))
    )

    audience_users = audiences.select("user_id", "campaign").distinct()
    audience_counts = (
        audience_users.join(user_profiles, "user_id")
        .groupBy("campaign", "profile")
        .agg(count("*").alias("listed"))
    )
    rank_window = "PARTITION BY campaign ORDER BY score DESC, profile"
    selected_profiles = (
        _score_profiles(profile_counts, responder_counts)
        .join(audience_counts, ["campaign", "profile"], "left")
        .selectExpr("*", "users - coalesce(listed, 0) AS free")
        .selectExpr(
            "*",
            f"sum(free) OVER ({rank_window}) - free AS better",
            "sum(free) OVER (PARTITION BY campaign) AS all_free",
        )
        .filter((col("better") < share * col("all_free")) & (col("score") > 0))
        .select(
            "campaign",
            "profile",
            "score",
            expr(f"try_divide({share} * all_free - better, free) AS taken"),
        )
    )
    uniform_hash = pmod(xxhash64("user_id", "campaign", lit(seed)), lit(1 << 32)) / (
        1 << 32
    )
    candidates = user_profiles.join(
        broadcast_if_small(selected_profiles), "profile"
    ).filter(uniform_hash < col("taken"))
    return candidates.join(audience_users, ["user_id", "campaign"], "left_anti").select(
        "campaign", "user_id", "score"
    )


def _score_profiles(
    profile_counts: DataFrame, responder_counts: DataFrame
) -> DataFrame:
    """Return `(campaign, profile, users, score)` for the profiles that share at least one bin with a responder."""
    profile_bins = profile_counts.selectExpr("*", "explode(profile) AS band")
    base_rates = (
        profile_bins.groupBy("band")
        .agg(F.sum("users").alias("users"))
        .selectExpr(
            "band",
            "users / sum(users) OVER (PARTITION BY substring_index(band, ':', 1)) AS base_share",
        )
    )
    # A bin's smoothed likelihood ratio is (1 + hits / (prior * base share)) / (1 + responders / prior).
    bin_stats = (
        responder_counts.selectExpr("*", "explode(profile) AS band")
        .groupBy("campaign", "band")
        .agg(F.sum("count").alias("hits"))
        .selectExpr(
            "*",
            f"sum(hits) OVER (PARTITION BY campaign) / {len(PROFILE_BIN_EDGES)} AS responders",
        )
        .join(base_rates, "band")
    )
    log_numerator = f"sum(log1p(hits / ({PRIOR_RESPONDERS} * base_share)))"
    score = expr(
        f"round({log_numerator} - {len(PROFILE_BIN_EDGES)} * log1p(max(responders) / {PRIOR_RESPONDERS}), 9) AS score"
    )
    return (
        profile_bins.join(bin_stats, "band")
        .groupBy("campaign", "profile", "users")
        .agg(score)
    )
