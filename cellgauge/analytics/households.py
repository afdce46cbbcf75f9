"""Identity resolution that clusters related accounts, so each household can be assigned to a single cell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    monotonically_increasing_id,
)

from cellgauge.functions.identifiers import folded_email
from cellgauge.operators.audience import get_cell_members
from cellgauge.operators.campaigns import Campaigns
from cellgauge.operators.graphs import connected_components
from cellgauge.operators.skew import salted_lookup
from cellgauge.runtime import by_user, materialize


def build_identity_clusters(users: DataFrame) -> DataFrame:
    """Cluster accounts that share a prospect ID, external ID or normalized email, directly or transitively.

    Rows without an account also contribute edges. `cluster_id` is the lowest user ID in the cluster.
    """
    identifier_cols = {
        "account": col("internal_user_id"),
        "prospect": col("internal_marketing_prospect_id"),
        "device": col("external_id"),
        "address": folded_email("email"),
    }
    # Materialize the node IDs before use, since recomputing a partition could assign different ones.
    nodes = users.select(
        *(column.alias(kind) for kind, column in identifier_cols.items())
    )
    nodes = materialize(
        nodes.withColumn("node", monotonically_increasing_id()), "accounts"
    )
    identifiers = nodes.unpivot(
        "node",
        [col(kind).cast("string").alias(kind) for kind in identifier_cols],
        "kind",
        "value",
    )
    identifiers = identifiers.filter("trim(value) <> ''")

    # Link each row to one representative row per identifier value instead of generating all pairs.
    identifier_stats = identifiers.groupBy("kind", "value").agg(
        F.min("node").alias("other"), count("*").alias("holders")
    )
    edges = salted_lookup(
        identifiers,
        materialize(identifier_stats.filter("holders > 1"), "shared-values"),
        ["value", "kind"],
    )
    accounts = materialize(
        nodes.filter("account IS NOT NULL")
        .join(connected_components(edges.select("node", "other")), "node", "left")
        .selectExpr("account AS user_id", "coalesce(component, node) AS component")
        .distinct(),
        "accounts",
    )
    cluster_stats = accounts.groupBy("component").agg(
        F.min("user_id").alias("lowest"), count("*").alias("size")
    )
    return salted_lookup(
        accounts,
        materialize(cluster_stats.filter("size > 1"), "clusters"),
        ["component"],
        "left",
    ).selectExpr(
        "user_id",
        "coalesce(lowest, user_id) AS cluster_id",
        "coalesce(size, 1) AS cluster_size",
    )


def compute_household_leakage(
    audiences: DataFrame, campaigns: Campaigns, users: DataFrame
) -> DataFrame:
    """Count control members who are also test members or share a household with one, per campaign with a control.

    These households are exposed to the offer, so a high share biases the measured lift downward.
    """
    assignments = (
        get_cell_members(audiences, campaigns, "test_group")
        .transform(by_user)
        .groupBy("user_id", "campaign")
        .agg(
            expr("bool_or(test_group = 'Test') AS tested"),
            expr("bool_or(test_group = 'Control') AS held_out"),
        )
    )
    return (
        assignments.join(build_identity_clusters(users), "user_id", "left")
        .groupBy(coalesce("cluster_id", "user_id"), "campaign")
        .agg(
            expr("count_if(tested) > 0 AS tested"),
            expr("count_if(held_out) AS controls"),
        )
        .filter("controls > 0")
        .groupBy("campaign")
        .agg(
            expr("count(*) AS control_households"),
            expr("count_if(tested) AS split_households"),
            expr("sum(controls) AS control_members"),
            expr("sum(IF(tested, controls, 0)) AS exposed_members"),
        )
        .withColumn("exposed_share", expr("exposed_members / control_members"))
    )
