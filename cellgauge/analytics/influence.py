"""Customer ranking by direct and indirect influence in the referral graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from cellgauge.analytics.referrals import get_referral_invites
from cellgauge.operators.graphs import propagate_scores
from cellgauge.operators.identity import build_account_lookup
from cellgauge.runtime import materialize, materialize_with_aggregates
from cellgauge.sources.warehouse import Warehouse

DAMPING_FACTOR = 0.85
# An email whose owner and inviter counts both exceed this threshold becomes a relay node named `@<email>`.
HOT_EMAIL_THRESHOLD = 32


def compute_referral_pagerank(warehouse: Warehouse) -> DataFrame:
    """Compute PageRank, normalized to a mean of 1, on the graph of edges from invited users to their referrers.

    Redistributing the rank of dangling nodes (users nobody invited) adds the same amount to every user. That
    only rescales the solution, so the iteration skips it and the final normalization accounts for it.
    """
    edges = materialize(_build_referral_graph(warehouse), "referral-links")
    endpoints = edges.selectExpr(
        "stack(2, source, referrers, 0L, target, 0L, invited) AS (node, referrers, invited)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("referrers").alias("referrers"), F.sum("invited").alias("invited_users")
    )
    nodes = materialize(degrees, "referral-nodes")
    weight_expr = f"IF(startswith(source, '@'), 1, sign * {DAMPING_FACTOR}D / referrers) AS weight"
    weighted_edges = (
        edges.drop("referrers")
        .join(nodes, expr("source = node"))
        .selectExpr("source", "target", weight_expr)
    )

    users = nodes.filter("NOT startswith(node, '@')")
    scored_users = users.join(
        propagate_scores(users.selectExpr("node", "1D AS base"), weighted_edges), "node"
    )
    scored_users, stats = materialize_with_aggregates(
        scored_users, "influence", mean=expr("coalesce(avg(score), 1)")
    )
    influence = col("score") / stats["mean"]
    return scored_users.select(
        expr("BIGINT(node) AS user_id"), "invited_users", influence.alias("influence")
    )


def _build_referral_graph(warehouse: Warehouse) -> DataFrame:
    """Build edges from invited users to their referrers, avoiding a many-to-many join on hot emails.

    Owners of a hot email link to its relay node, which links to its inviters. An owner who is also an inviter
    gets a negative self-loop to cancel their own contribution. A user with multiple hot emails uses only the
    relay of the one with the most inviters, so no referrer is counted twice.
    """
    inviters = (
        get_referral_invites(warehouse)
        .select("email", "referrer_id")
        .dropna()
        .distinct()
    )
    owners = build_account_lookup(warehouse["users"], "email")
    relays = _find_hot_emails(inviters).join(
        _find_hot_emails(owners), "email", "left_semi"
    )
    relays, stats = materialize_with_aggregates(relays, "relays", addresses=count("*"))
    if not stats["addresses"]:
        return _build_edges(
            _join_referral_pairs(owners, inviters), "user_id", "referrer_id"
        )

    largest_relay_aggs = (
        expr("max_by(email, struct(count, email)) AS email"),
        expr("max(count) AS inviters"),
    )
    relayed_users = materialize(
        owners.join(relays, "email").groupBy("user_id").agg(*largest_relay_aggs),
        "relayed",
    )
    direct_pairs = (
        _join_referral_pairs(
            owners.join(relayed_users, ["user_id", "email"], "left_anti"), inviters
        )
        .join(relayed_users, "user_id", "left")
        .join(inviters, ["referrer_id", "email"], "left_anti")
    )
    relay_inviters = (
        relayed_users.groupBy("email")
        .agg(count("*").alias("owners"))
        .join(inviters, "email")
    )
    self_invites = relayed_users.join(
        inviters.withColumnRenamed("referrer_id", "user_id"), ["user_id", "email"]
    )
    return (
        _build_edges(direct_pairs, "user_id", "referrer_id")
        .union(
            _build_edges(
                relayed_users,
                "user_id",
                "'@' || email",
                referrers="inviters",
                invited="0L",
            )
        )
        .union(
            _build_edges(
                relay_inviters,
                "'@' || email",
                "referrer_id",
                referrers="0L",
                invited="owners",
            )
        )
        .union(_build_edges(self_invites, "user_id", "user_id", sign=-1))
    )


def _find_hot_emails(df: DataFrame) -> DataFrame:
    return df.groupBy("email").count().filter(col("count") > HOT_EMAIL_THRESHOLD)


def _join_referral_pairs(owners: DataFrame, inviters: DataFrame) -> DataFrame:
    return (
        owners.join(inviters, "email")
        .filter("user_id <> referrer_id")
        .select("user_id", "referrer_id")
        .distinct()
    )


def _build_edges(
    df: DataFrame,
    source: str,
    target: str,
    sign: int = 1,
    referrers: str = "1L",
    invited: str = "1L",
) -> DataFrame:
    """Build edges that add `referrers` to the source's out-degree and `invited` to the target's in-degree."""
    return df.selectExpr(
        f"STRING({source}) AS source",
        f"STRING({target}) AS target",
        f"{sign} AS sign",
        f"{sign} * {referrers} AS referrers",
        f"{sign} * {invited} AS invited",
    )
