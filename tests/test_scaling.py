"""Test that query plans scale and that results are independent of the plan Spark chooses."""

import re
from collections import Counter
from datetime import date, datetime
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id

from cellgauge import Campaigns, runtime
from cellgauge.analytics.subscriptions import subscription_spells
from cellgauge.models import features
from cellgauge.operators import skew
from cellgauge.operators.identity import resolve_users
from cellgauge.operators.ledgers import LedgerScope, app_ledger
from cellgauge.operators.redemption import with_redemption
from cellgauge.operators.skew import (
    count_row_occurrences,
    salted_join,
    salted_lookup,
    with_preceding_aggregate,
)
from cellgauge.operators.validation import audit_tables
from cellgauge.queries import cells, members
from cellgauge.queries.snapshot import open_table
from cellgauge.queries.statements import load_statement
from cellgauge.sources.schemas import TABLE_SCHEMAS, conform_to_schema
from cellgauge.sources.warehouse import Warehouse
from tests.helpers import assert_matches_sql, assert_same_rows, table, make_warehouse

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SKEW_JOIN_CONF = NO_BROADCAST_CONF | {
    "spark.sql.shuffle.partitions": "13",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "500",
}
AQE_AND_ANSI_DISABLED_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.ansi.enabled": "false",
}


@pytest.fixture
def plan_of(capsys, session_settings):
    """Return a function that captures a DataFrame's physical plan with automatic broadcast joins disabled."""

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    session_settings(NO_BROADCAST_CONF | {"spark.sql.maxMetadataStringLength": "2000"})
    return explain


def test_user_metrics_has_no_shuffle_between_join_and_aggregation(
    spark, sample, plan_of
):
    post_join_plan = plan_of(members.user_metrics(spark, sample)).partition(
        "SortMergeJoin"
    )[0]
    assert "HashAggregate" in post_join_plan and "Exchange" not in post_join_plan


def test_resolve_users_skips_users_scan_when_all_rows_have_user_ids(
    spark, sample, plan_of
):
    audiences_df = open_table(spark, sample, "audiences").filter("user_id IS NOT NULL")
    assert "users.parquet" not in plan_of(
        resolve_users(audiences_df, open_table(spark, sample, "users"))
    )


def test_top_spenders_applies_group_limit_before_shuffle(spark, sample, plan_of):
    assert re.search(
        "WindowGroupLimit.*Partial", plan_of(cells.top_spenders_per_cell(spark, sample))
    )


@pytest.mark.parametrize("block_seconds", [1, 7 * 86_400, 10**11])
def test_subscription_spells_are_independent_of_block_size(spark, messy, block_seconds):
    spells_df = subscription_spells(
        open_table(spark, messy, "status_changes"), block_seconds
    )
    assert_matches_sql(spells_df, messy, load_statement("subscription_spells"))


def test_salted_lookup_distributes_hot_key_across_partitions(spark, session_settings):
    session_settings(
        NO_BROADCAST_CONF
        | AQE_AND_ANSI_DISABLED_CONF
        | {"spark.sql.shuffle.partitions": "32"}
    )
    skewed_df = spark.range(20_000, numPartitions=64).selectExpr(
        "IF(id % 2 = 0, 0, id) AS key"
    )
    lookup_df = spark.range(10_000).selectExpr("id AS key", "-id AS value")
    joined_df = salted_lookup(skewed_df, lookup_df, ["key"], "left")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left").collect())
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 3000
    )


def get_largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_salted_join_distributes_hot_keys_on_both_sides(spark, session_settings):
    session_settings(
        NO_BROADCAST_CONF
        | AQE_AND_ANSI_DISABLED_CONF
        | {"spark.sql.shuffle.partitions": "32"}
    )
    left_df = spark.range(9000).selectExpr("IF(id % 3 = 0, 1, id) AS key", "id AS one")
    right_df = spark.range(9000).selectExpr(
        "IF(id % 3 = 0, 2, id) AS key", "id AS other"
    )
    joined_df = salted_join(left_df, right_df, ["key"])
    assert_same_rows(joined_df, left_df.join(right_df, "key").collect())
    assert get_largest_partition_fraction(joined_df) < 0.1


@pytest.mark.parametrize("hot", ["audiences", "users"])
def test_resolve_users_distributes_skewed_email_across_partitions(
    spark, session_settings, hot
):
    session_settings(
        NO_BROADCAST_CONF
        | AQE_AND_ANSI_DISABLED_CONF
        | {"spark.sql.shuffle.partitions": "32"}
    )

    def make_df(name, *columns):
        email_expr = f"IF(id % 3 = 0 AND '{name}' = '{hot}', 1, id) AS email"
        return conform_to_schema(
            spark.range(9000, numPartitions=32).selectExpr(email_expr, *columns),
            TABLE_SCHEMAS[name],
        )

    resolved_df = resolve_users(
        make_df("audiences", "'Winter' AS campaign"),
        make_df("users", "id AS internal_user_id"),
    )
    assert get_largest_partition_fraction(resolved_df) < 0.1


def test_app_ledger_salts_join_on_skewed_external_id(spark, plan_of):
    users_df = spark.range(900).selectExpr(
        "id AS internal_user_id", "IF(id % 3 = 0, 0, id) AS external_id"
    )
    app_event = {
        "platform": "ios",
        "external_user_id": "0",
        "client_timestamp": datetime(2024, 1, 9),
    }
    tables = {
        "users": conform_to_schema(users_df, TABLE_SCHEMAS["users"]),
        "track_events": table(spark, "track_events", [app_event]),
    }
    ledger_df = app_ledger(Warehouse.from_frames(spark, **tables), LedgerScope())
    assert re.search(r"hashpartitioning\(external_id#\d+, _salt", plan_of(ledger_df))
    assert_same_rows(
        ledger_df.select("user_id"), [(user_id,) for user_id in range(0, 900, 3)]
    )


@pytest.mark.parametrize("windows_per_task, most", [(100_000, 0.2), (100, 0.07)])
def test_user_snapshots_are_distributed_across_partitions(
    spark, session_settings, monkeypatch, windows_per_task, most
):
    session_settings(NO_BROADCAST_CONF)
    monkeypatch.setattr(features, "WINDOWS_PER_TASK", windows_per_task)
    warehouse = make_warehouse(
        spark,
        status_changes=[
            (user_id, datetime(2024, 1, 9, 12), 2) for user_id in range(1000)
        ],
    )
    users_df = warehouse["status_changes"].select("user_id").distinct()
    start_dates = [date(2024, n, 1) for n in (1, 2, 3)]
    snapshots_df = features.build_user_snapshots(
        users_df, warehouse, start_dates, 28, ["canceled"]
    )
    rows = snapshots_df.select(
        "user_id", "start_date", "canceled", spark_partition_id()
    ).collect()
    expected = [
        (user_id, start, start.month == 1)
        for user_id in range(1000)
        for start in start_dates
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert max(Counter(row[3] for row in rows).values()) < most * len(rows)


def test_audit_partition_count_scales_with_table_size(spark, monkeypatch, plan_of):
    monkeypatch.setattr(skew, "COUNTED_BYTES_PER_TASK", 10_000)

    def count_audit_partitions(num_events):
        rows = [
            {"message_id": n // 2, "user_id": n // 2 % 4 or None}
            for n in range(num_events)
        ]
        audit_df = audit_tables(
            make_warehouse(
                spark, others_empty=True, users=[(1,), (1,), (2,)], track_events=rows
            )
        )
        (num_partitions,) = re.findall(
            r"Exchange hashpartitioning\(message_id.*, (\d+)\), REPARTITION",
            plan_of(audit_df),
        )
        assert (
            "track_events",
            num_events,
            num_events // 2,
            num_events // 4,
            num_events // 4,
            3,
        ) in audit_df.collect()
        return int(num_partitions)

    assert count_audit_partitions(1600) > 3 * count_audit_partitions(400)


def test_count_row_occurrences_preaggregates_hot_rows_before_shuffle(
    spark, monkeypatch, plan_of
):
    monkeypatch.setattr(skew, "COUNTED_BYTES_PER_TASK", 50_000)
    # ("a", None) and (None, "a") have the same hash because Spark skips nulls when hashing.
    skewed_records = [("a", None)] * 3000 + [(None, "a"), (None, None), ("", None)] * 2
    records = skewed_records + [(str(n // 3), "b") for n in range(3000)]
    counts_df = count_row_occurrences(
        spark.createDataFrame(records, "one string, other string")
    )
    assert re.search(r"partial_count.*\n.*Filter \(?xxhash64", plan_of(counts_df))
    assert_same_rows(
        counts_df,
        [(*row, occurrences) for row, occurrences in Counter(records).items()],
    )
    assert get_largest_partition_fraction(counts_df) < 0.15


def test_redemption_handles_cell_count_above_in_memory_limit(spark):
    select_exprs = (
        "id DIV 20 AS campaign",
        "id % 20 + 1 AS row_no",
        "id AS target_name",
        "'SAVE' AS discount_name",
    )
    templates_df = conform_to_schema(
        spark.range(runtime.MAX_SMALL_ROWS + 20).selectExpr(*select_exprs),
        TABLE_SCHEMAS["campaign_templates"],
    )
    warehouse = make_warehouse(
        spark,
        user_discounts=[(5, "SAVE", 1), (6, "SAVE", 2)],
        discount_redemptions=[(1, 5)],
    )
    audiences_df = table(spark, "audiences", [("0", "7", 1), ("0", "7", 2)])
    redemptions_df = with_redemption(
        audiences_df, Campaigns.from_templates(templates_df), warehouse
    )
    assert_same_rows(
        redemptions_df.select("user_id", "offer_redeemed"), [(1, True), (2, False)]
    )


@pytest.mark.parametrize("rows_per_block", [1, 7, 1000])
def test_running_sums_carry_across_blocks(spark, rows_per_block):
    df = spark.range(100).selectExpr("id", "IF(id % 2 = 0, 'even', NULL) AS kind")
    block = expr(f"id DIV {rows_per_block}")
    running_sums_df = with_preceding_aggregate(
        df, "before", F.sum, col("id"), keys=["kind"], block=block, order=["id"]
    )
    groups = (range(0, 100, 2), range(1, 100, 2))
    assert_same_rows(
        running_sums_df.drop("kind"),
        [pair for ids in groups for pair in zip(ids, [None, *accumulate(ids)])],
    )
