"""Tests for graph algorithms against in-memory reference implementations."""

import random
from collections import Counter, defaultdict
from datetime import datetime

import numpy as np
import pytest

from cellgauge.analytics.influence import HOT_EMAIL_THRESHOLD, compute_referral_pagerank
from cellgauge.operators import graphs
from cellgauge.queries import audiences, business
from cellgauge.queries.statements import load_statement
from cellgauge.runtime import create_local_df
from cellgauge.sources.schemas import LONG, build_schema
from tests.helpers import assert_same_rows, sql_rows, run_statement, make_warehouse


def make_long_df(spark, columns, rows):
    return create_local_df(
        spark,
        [dict(zip(columns, row)) for row in rows],
        build_schema(**dict.fromkeys(columns, LONG)),
    )


def reference_components(edges):
    parent = {}

    def find(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {node: find(node) for node in parent}


def reference_page_rank(edges):
    user_ids, endpoints = np.unique(np.array(sorted(edges)), return_inverse=True)
    source, target = endpoints.reshape(-1, 2).T
    out_degree = np.bincount(source, minlength=len(user_ids))
    rank = np.ones(len(user_ids))
    for _ in range(300):
        contributions = np.bincount(
            target, rank[source] / out_degree[source], len(user_ids)
        )
        rank = 0.15 + 0.85 * (
            contributions + rank[out_degree == 0].sum() / len(user_ids)
        )
    return zip(
        user_ids.tolist(),
        np.bincount(target, minlength=len(user_ids)).tolist(),
        rank.tolist(),
    )


@pytest.mark.parametrize("edges_per_chunk", [1, 20, 10_000])
def test_connected_components_on_path_star_and_random_graphs(spark, edges_per_chunk):
    rng = random.Random(3)
    shuffled = rng.sample(range(1000, 1100), 100)
    edges = (
        [(n, n + 1) for n in range(-50, 50)]
        + list(zip(shuffled, shuffled[1:]))
        + [(2050, n) for n in range(2000, 2100)]
    )
    edges += [
        (rng.randrange(3000, 3200), rng.randrange(3000, 3200)) for _ in range(150)
    ]
    components_df = graphs.connected_components(
        make_long_df(spark, ["node", "other"], edges), edges_per_chunk
    )
    assert_same_rows(
        components_df,
        [
            (node, root)
            for node, root in reference_components(edges).items()
            if node != root
        ],
    )


def reference_households(snapshot_dir):
    edges = []
    for user_id, external_id, prospect_id, email in sql_rows(
        snapshot_dir, "SELECT * FROM users"
    ):
        identifiers = enumerate(
            [user_id, external_id, prospect_id, email and email.strip(" ").lower()]
        )
        nodes = [
            (id_type, value)
            for id_type, value in identifiers
            if value is not None and str(value).strip(" ")
        ]
        edges += [(nodes[0], node) for node in nodes]
    return {
        user_id: root
        for (id_type, user_id), (_, root) in reference_components(edges).items()
        if id_type == 0
    }


def test_identity_clusters(spark, snapshot):
    clusters = reference_households(snapshot)
    sizes = Counter(clusters.values())
    expected = [
        (user_id, cluster, sizes[cluster]) for user_id, cluster in clusters.items()
    ]
    assert_same_rows(audiences.identity_clusters(spark, snapshot), expected)


def test_household_leakage(spark, snapshot):
    clusters = reference_households(snapshot)
    arms_by_campaign = defaultdict(lambda: defaultdict(list))
    for member in run_statement(snapshot, "campaign_members"):
        arms_by_campaign[member["campaign"]][member["test_group"]].append(
            member["user_id"]
        )
    expected = []
    for campaign, arms in arms_by_campaign.items():
        test_households, control_households = (
            [clusters.get(user_id, user_id) for user_id in set(arms[arm])]
            for arm in ("Test", "Control")
        )
        exposed = [
            household
            for household in control_households
            if household in test_households
        ]
        if control_households:
            counts = (
                len(set(control_households)),
                len(set(exposed)),
                len(control_households),
                len(exposed),
            )
            expected.append((campaign, *counts, len(exposed) / len(control_households)))
    assert_same_rows(audiences.household_leakage(spark, snapshot), expected)


def test_forest_stats_on_deep_and_wide_trees(spark):
    rng = random.Random(4)
    parents = {0: None, 1000: None, 5000: None} | {n: n - 1 for n in range(1, 70)}
    parents |= {
        n: rng.choice([1000, rng.randrange(1000, n), rng.randrange(70)])
        for n in range(1001, 1300)
    }

    def path_to_root(node):
        return [] if node is None else [node, *path_to_root(parents[node])]

    descendant_counts = Counter(
        ancestor for node in parents for ancestor in path_to_root(node)[1:]
    )
    expected = [
        (
            node,
            parent,
            path_to_root(node)[-1],
            len(path_to_root(node)) - 1,
            descendant_counts[node],
        )
        for node, parent in parents.items()
    ]
    assert_same_rows(
        graphs.compute_forest_stats(
            make_long_df(spark, ["node", "parent"], parents.items())
        ),
        expected,
    )


def test_referral_influence_matches_reference_pagerank(spark, snapshot):
    edges = sql_rows(
        snapshot,
        f"SELECT DISTINCT user_id, referrer_id FROM ({load_statement('delivered_invites')}) WHERE user_id <> referrer_id",
    )
    assert_same_rows(
        business.referral_influence_rank(spark, snapshot), reference_page_rank(edges)
    )


def test_referral_pagerank_with_hot_email_key(spark):
    hot_email_users = range(HOT_EMAIL_THRESHOLD + 5)
    user_emails = [(user_id, "office@x") for user_id in hot_email_users] + [
        (0, "home@x"),
        (200, "boss@x"),
    ]
    invites = [(200 + user_id, "office@x") for user_id in hot_email_users] + [
        (1, "office@x"),
        (200, "home@x"),
        (300, "home@x"),
        (400, "boss@x"),
    ]
    warehouse = make_warehouse(
        spark,
        users=[(user_id, None, None, email) for user_id, email in user_emails],
        referral_invites=[
            (referrer_id, email, datetime(2024, 1, 1)) for referrer_id, email in invites
        ],
    )
    edges = {
        (user_id, referrer_id)
        for user_id, email in user_emails
        for referrer_id, invited_email in invites
        if email == invited_email and user_id != referrer_id
    }
    assert_same_rows(compute_referral_pagerank(warehouse), reference_page_rank(edges))
