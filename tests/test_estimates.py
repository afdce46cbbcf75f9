"""Tests for sketches, bootstrap resampling and random splits against exact counts and documented error bounds."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from cellgauge import Warehouse
from cellgauge.analytics import bootstrap, sketches, targeting
from cellgauge.queries import audiences, business, cells
from cellgauge.queries.snapshot import open_snapshot
from cellgauge.queries.statements import load_statement
from cellgauge.sources.schemas import TABLE_SCHEMAS, USER_ID_COLUMNS, conform_to_schema
from tests.helpers import assert_same_rows, sql_rows, run_statement


def assert_close_count(estimate, exact):
    assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_campaign_reach(spark, large_sample):
    members = defaultdict(set)
    for row in run_statement(large_sample, "member_periods"):
        members[row["start_date"], row["campaign"]].add(row["user_id"])
    estimates = {
        (row.start_date, row.campaign): row
        for row in audiences.approx_campaign_reach(spark, large_sample).collect()
    }
    assert estimates.keys() == members.keys()
    cumulative_users = set()
    for key in sorted(members):
        cumulative_users |= members[key]
        assert_close_count(estimates[key].reach, len(members[key]))
        assert_close_count(estimates[key].cumulative_reach, len(cumulative_users))

    sampled_keys = sorted(members)[::5]
    sketches_df = sketches.build_reach_sketches(*open_snapshot(spark, large_sample)[:2])
    assert_close_count(
        sketches.estimate_combined_reach(
            sketches_df, [name for _, name in sampled_keys]
        ),
        len(set().union(*map(members.get, sampled_keys))),
    )


def test_rolling_visitors(spark, snapshot):
    visitors = defaultdict(set)
    visits_sql = """SELECT platform, timezone('America/New_York', timezone('UTC', received_at))::DATE,
                       CASE WHEN platform = 'web' THEN user_id::VARCHAR
                            WHEN platform IN ('ios', 'android') THEN external_user_id END AS visitor
                FROM track_events WHERE visitor IS NOT NULL"""
    for platform, day, visitor in sql_rows(snapshot, visits_sql):
        visitors[platform, day].add(visitor)
    estimates = business.approx_rolling_visitors(spark, snapshot).collect()
    assert sorted(row[:2] for row in estimates) == sorted(visitors)
    for platform, day, daily, rolling in estimates:
        assert_close_count(daily, len(visitors[platform, day]))
        assert_close_count(
            rolling,
            len(
                set().union(
                    *(
                        visitors[platform, day - timedelta(days_ago)]
                        for days_ago in range(28)
                    )
                )
            ),
        )


def test_spend_quantiles(spark, snapshot):
    buyers_sql = f"({load_statement('campaign_members')}) JOIN ({load_statement('box_order_metrics')}) USING (campaign, user_id)"
    spend_sql = f"""SELECT campaign, target_name, period_name, list(gov ORDER BY gov)
                 FROM {buyers_sql} WHERE total_boxes_ordered > 0 GROUP BY ALL"""
    sorted_spend = {row[:3]: row[3] for row in sql_rows(snapshot, spend_sql)}
    estimates = cells.approx_spend_quantiles(spark, snapshot).collect()
    assert sorted(row[:4] for row in estimates) == sorted(
        (*key, len(values)) for key, values in sorted_spend.items()
    )
    for row in estimates:
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[4:]):
            min_rank = math.floor((quantile - 0.005) * row.buyers)
            max_rank = math.ceil((quantile + 0.005) * row.buyers)
            assert estimate in sorted_spend[row[:3]][max(min_rank, 1) - 1 : max_rank]


def test_heavy_hitters(spark, large_sample):
    heavy_hitters = business.heavy_hitter_accounts(spark, large_sample).collect()
    for source in sketches.HEAVY_HITTER_SOURCES:
        exact_counts = dict(
            sql_rows(
                large_sample,
                f"SELECT {USER_ID_COLUMNS[source]} AS who, count(*) FROM {source} WHERE who IS NOT NULL GROUP BY 1",
            )
        )
        total = sum(exact_counts.values())
        rows = [row for row in heavy_hitters if row.source == source]
        assert {
            user_id for user_id, count in exact_counts.items() if count >= 0.001 * total
        } <= {row.user_id for row in rows}
        for row in rows:
            assert (
                row.source_rows == total and exact_counts[row.user_id] >= 0.0005 * total
            )
            assert abs(row.estimated_rows - exact_counts[row.user_id]) <= 0.0001 * total


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    users_df = spark.range(2_000_000).selectExpr(
        "CASE WHEN id % 1000 = 0 THEN -1 WHEN id % 2500 = 1 THEN -2 ELSE id END"
    )
    tables = {
        source: users_df.toDF(USER_ID_COLUMNS[source])
        for source in sketches.HEAVY_HITTER_SOURCES
    }
    conformed_tables = {
        name: conform_to_schema(df, TABLE_SCHEMAS[name]) for name, df in tables.items()
    }
    heavy_hitters = sketches.find_heavy_hitters(
        Warehouse.from_frames(spark, **conformed_tables)
    ).collect()
    assert [row.user_id for row in heavy_hitters] == [-1] * 3
    assert all(abs(row.estimated_rows - 2000) <= 200 for row in heavy_hitters)


@pytest.mark.parametrize("outcomes_per_block", [20, bootstrap.OUTCOMES_PER_BLOCK])
def test_bootstrap_interval_matches_numpy_reference(spark, sample, outcomes_per_block):
    buyers_sql = f"({load_statement('compared_users')}) JOIN ({load_statement('promo_orders')}) USING (campaign, user_id)"
    arms_by_cell = defaultdict(lambda: {True: [], False: []})
    outcomes_sql = f"""SELECT campaign, target_name, tested, gov::DOUBLE, total_boxes_ordered
                 FROM {buyers_sql} WHERE total_boxes_ordered > 0 ORDER BY ALL"""
    for campaign, target, is_test, *outcome in sql_rows(sample, outcomes_sql):
        arms_by_cell[campaign, target][is_test].append(outcome)
    lift_rows = bootstrap.aov_lift(
        *open_snapshot(spark, sample), outcomes_per_block=outcomes_per_block
    ).collect()
    assert {row[:2] for row in lift_rows} == {
        cell for cell, arms in arms_by_cell.items() if min(map(len, arms.values())) >= 5
    }

    def compute_aov(outcomes):
        return outcomes[..., 0].sum(axis=-1) / outcomes[..., 1].sum(axis=-1)

    rng = np.random.default_rng(0)
    for row in lift_rows:
        test, control = (
            np.array(arms_by_cell[row[:2]][is_test]) for is_test in (True, False)
        )
        assert row[2:5] == (
            len(test),
            len(control),
            pytest.approx(compute_aov(test) - compute_aov(control)),
        )
        resampled = [
            compute_aov(arm[rng.integers(len(arm), size=(20_000, len(arm)))])
            for arm in (test, control)
        ]
        bounds = np.percentile(resampled[0] - resampled[1], [0.5, 7, 93, 99.5])
        assert (
            bounds[0] <= row.ci_low <= bounds[1]
            and bounds[2] <= row.ci_high <= bounds[3]
        )


def test_bootstrap_depends_on_seed_not_partitioning_or_duplicates(spark, sample):
    audiences_df, campaigns, warehouse = open_snapshot(spark, sample)
    baseline = sorted(cells.bootstrap_aov_lift(spark, sample).collect())
    assert baseline == sorted(
        bootstrap.aov_lift(
            audiences_df.union(audiences_df).repartition(5), campaigns, warehouse
        ).collect()
    )
    assert baseline != sorted(cells.bootstrap_aov_lift(spark, sample, seed=1).collect())


def test_holdout_has_exact_size_and_uniform_spread_per_stratum(
    spark, large_sample, tmp_path
):
    box_counts_sql = f"""SELECT internal_user_id, count(DISTINCT delivery_date)
                  FROM users LEFT JOIN ({load_statement("qualifying_boxes")}) ON user_id = internal_user_id
                  WHERE internal_user_id IS NOT NULL GROUP BY 1"""
    strata = [
        (user_id, "0" if n == 0 else "1-3" if n < 4 else "4-15" if n < 16 else "16+")
        for user_id, n in sql_rows(large_sample, box_counts_sql)
    ]
    split = sorted(
        audiences.stratified_holdout_split(
            spark, large_sample, lists=f"{tmp_path}/Split"
        ).collect()
    )
    assert_same_rows([row[:2] for row in split], strata)
    for stratum, size in Counter(stratum for _, stratum in strata).items():
        is_control = [
            row.test_group == "Control" for row in split if row.stratum == stratum
        ]
        assert sum(is_control) == size // 10
        assert 0.4 < sum(is_control[: size // 2]) / sum(is_control) < 0.6
    assert Counter(
        path.parent.name for path in (tmp_path / "Split").glob("*/*.csv")
    ) == {"Test": 4, "Control": 4}


def test_holdout_depends_on_seed_not_partitioning_or_duplicates(spark, sample):
    warehouse = Warehouse.from_parquet(spark, sample)
    duplicated_warehouse = warehouse.replacing(
        **{
            name: warehouse[name].union(warehouse[name]).repartition(7)
            for name in ("users", "boxes")
        }
    )
    baseline = sorted(targeting.assign_stratified_holdout(warehouse, seed=1).collect())
    assert baseline == sorted(
        targeting.assign_stratified_holdout(duplicated_warehouse, seed=1).collect()
    )
    assert baseline != sorted(
        targeting.assign_stratified_holdout(warehouse, seed=2).collect()
    )
