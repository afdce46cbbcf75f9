"""Tests that evaluate models on held-out dates and on synthetic customers with a known treatment effect."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, xxhash64

from cellgauge import Warehouse
from cellgauge.models import (
    forecasts,
    lookalikes,
    matching,
    propensity,
    segments,
    uplift,
)
from cellgauge.models.features import predict
from cellgauge.queries import predictions
from cellgauge.queries.snapshot import AS_OF, open_snapshot
from cellgauge.queries.statements import load_statement
from tests.helpers import (
    assert_same_rows,
    make_campaigns,
    sql_rows,
    sql_table,
    table,
    template,
    make_warehouse,
)

START = date(2024, 1, 8)
OFFER_AND_HOLDOUT = [
    {"target_name": "Offer", "discount_name": "SAVE"},
    {"target_name": "Holdout", "test_group": "Control"},
]


def area_under_roc(labels, scores):
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def truncate_facts_from(warehouse, cutoff):
    return warehouse.replacing(
        boxes=warehouse["boxes"].where(f"delivery_date < '{cutoff}'"),
        status_changes=warehouse["status_changes"].where(
            f"created_at < TIMESTAMP_NTZ'{cutoff} 04:00:00'"
        ),
    )


def box(user_id, days_from_start, value="50.00"):
    return (
        user_id,
        START + timedelta(days_from_start),
        f"week {days_from_start // 7}",
        "normal",
        "shipped",
        1,
        Decimal(value),
        0,
    )


def make_population(spark, size, assignments, places_order):
    """Build a warehouse in which even user IDs are active and order weekly, and odd user IDs churned long ago.

    `places_order` is a predicate on the user ID that selects who orders during the promotion.
    """
    user_ids = range(size)
    past_boxes = [
        box(user_id, -7 * weeks_ago)
        for user_id in user_ids
        for weeks_ago in (range(1, 9) if user_id % 2 == 0 else (30, 31))
    ]
    status_changes = [(user_id, datetime(2023, 5, 1), 0) for user_id in user_ids] + [
        (user_id, datetime(2023, 7, 1), 2) for user_id in user_ids[1::2]
    ]
    return make_warehouse(
        spark,
        users=[(user_id,) for user_id in user_ids],
        audiences=[
            ("Winter", target, user_id) for user_id, target in assignments.items()
        ],
        boxes=past_boxes
        + [box(user_id, 2) for user_id in user_ids if places_order(user_id)],
        status_changes=status_changes,
        others_empty=True,
    )


def test_order_propensity(spark, large_sample, tmp_path):
    scored = predictions.order_propensity_model(
        spark, large_sample, save_to=f"{tmp_path}/model"
    ).toPandas()
    examples_sql = f"""SELECT campaign, user_id, total_boxes_ordered > 0 AS ordered, active_before
                   FROM ({load_statement("promo_orders")}) JOIN ({load_statement("member_baselines")}) USING (campaign, user_id)
                   JOIN ({load_statement("campaign_runs")}) USING (campaign) WHERE start_date >= '2024-04-01'"""
    expected = sql_table(large_sample, examples_sql).to_pandas()
    merged = scored.merge(expected, validate="1:1")
    assert (
        len(merged) == len(scored) == len(expected) and merged.score.between(0, 1).all()
    )
    assert area_under_roc(merged.ordered, merged.score) > area_under_roc(
        merged.ordered, merged.active_before
    )
    assert merged.score.mean() == pytest.approx(merged.ordered.mean(), abs=0.05)

    audiences_df, campaigns, warehouse = open_snapshot(spark, large_sample)
    truncated_examples_df = propensity.build_promo_examples(
        audiences_df,
        campaigns.only(["Habit Builder"]),
        truncate_facts_from(warehouse, "2024-04-01"),
    )
    rescored_df = propensity.score_propensity(
        PipelineModel.load(f"{tmp_path}/model"), truncated_examples_df
    ).select("user_id", "score")
    assert_same_rows(
        rescored_df,
        scored[scored.campaign == "Habit Builder"][["user_id", "score"]].itertuples(
            index=False
        ),
    )


def test_churn_risk(spark, large_sample):
    scored = predictions.churn_risk_model(spark, large_sample).toPandas()
    labels_sql = f"""SELECT user_id, count(*) FILTER (change_type = 2 AND day BETWEEN '2024-06-01' AND '2024-06-28') > 0
                 FROM ({load_statement("dated_changes")}) GROUP BY 1
                 HAVING last(leaves_active ORDER BY created_at, leaves_active) FILTER (day < '2024-06-01')"""
    assert_same_rows(
        scored[["user_id", "canceled"]].itertuples(index=False),
        sql_rows(large_sample, labels_sql),
    )
    assert (
        scored.risk.between(0, 1).all()
        and area_under_roc(scored.canceled, scored.risk) >= 0.56
    )
    assert scored.risk.mean() == pytest.approx(scored.canceled.mean(), abs=0.04)


def test_value_forecast(spark, sample):
    scored = predictions.customer_value_forecast(spark, sample).toPandas()
    spend_sql = f"""SELECT user_id, coalesce(sum(gov) FILTER (delivery_date BETWEEN '2024-05-05' AND '2024-06-29'), 0)
                FROM ({load_statement("qualifying_boxes")}) GROUP BY 1 HAVING min(delivery_date) < '2024-05-05'"""
    assert_same_rows(
        scored[["user_id", "actual_gov"]].itertuples(index=False),
        sql_rows(sample, spend_sql),
    )
    actual = scored.actual_gov.astype(float)
    assert np.isfinite(scored.predicted_gov).all() and (scored.predicted_gov >= 0).all()
    assert (scored.predicted_gov - actual).abs().mean() <= 0.8 * (
        actual - actual.median()
    ).abs().mean()
    assert scored.predicted_gov.sum() == pytest.approx(actual.sum(), rel=0.25)


@pytest.mark.parametrize("forecast", [forecasts.churn_risk, forecasts.value_forecast])
def test_forecasts_do_not_leak_data_after_cutoff(spark, sample, forecast):
    warehouse = Warehouse.from_parquet(spark, sample)
    cutoff = date(2024, 5, 5)
    full_rows, truncated_rows = (
        forecast(source, cutoff).collect()
        for source in (warehouse, truncate_facts_from(warehouse, cutoff))
    )
    assert_same_rows(
        [row[::2] for row in truncated_rows], [row[::2] for row in full_rows]
    )


def test_behavior_segments(spark, sample, tmp_path):
    segments_df = predictions.behavior_segments(
        spark, sample, save_to=f"{tmp_path}/model"
    )
    rfm_sql = f"""SELECT user_id, DATE '2024-06-30' - max(delivery_date), count(DISTINCT delivery_date), sum(gov)
                 FROM ({load_statement("qualifying_boxes")}) WHERE delivery_date <= '2024-06-30' GROUP BY 1"""
    assert_same_rows(segments_df.drop("segment"), sql_rows(sample, rfm_sql))

    segments_pdf = segments_df.toPandas()
    log_features = np.log1p(
        segments_pdf[["recency_days", "lifetime_boxes", "gov"]]
        .astype(float)
        .clip(lower=0)
    )
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(segments_pdf.segment).mean()
    distances = pd.DataFrame(
        {
            segment: ((points - centroid) ** 2).sum(axis=1)
            for segment, centroid in centroids.iterrows()
        }
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.idxmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    assert (
        distances.to_numpy()[segments_pdf.index, segments_pdf.segment].sum()
        <= 0.3 * (points**2).to_numpy().sum()
    )

    rfm_df = segments.compute_rfm_metrics(Warehouse.from_parquet(spark, sample), AS_OF)
    assert_same_rows(
        segments.assign_segments(PipelineModel.load(f"{tmp_path}/model"), rfm_df),
        segments_df.collect(),
    )


def test_uplift_recovers_heterogeneous_treatment_effects(spark):
    rng = random.Random(1)
    assignments = {
        user_id: "Offer" if rng.random() < 0.8 else "Holdout" for user_id in range(5000)
    }

    def places_order(user_id):
        return rng.random() < (
            0.8
            if user_id % 2 == 0
            else 0.35 if assignments.get(user_id) == "Offer" else 0.05
        )

    warehouse = make_population(spark, 6000, assignments, places_order)
    campaigns = make_campaigns(spark, template(cells=OFFER_AND_HOLDOUT))
    model = uplift.train_uplift(
        uplift.build_experiment_examples(warehouse["audiences"], campaigns, warehouse)
    )
    unseen = (
        uplift.score_uplift(model, warehouse, START, promo_days=7)
        .where("user_id >= 5000")
        .toPandas()
    )
    assert len(unseen) == 1000
    assert unseen.uplift.groupby(unseen.user_id % 2).mean().tolist() == pytest.approx(
        [0.0, 0.3], abs=0.05
    )


def test_uplift_predicts_observed_lift_for_held_out_users(spark, large_sample):
    examples_df = uplift.build_experiment_examples(*open_snapshot(spark, large_sample))
    is_held_out = xxhash64("user_id") > 0
    model, scored = uplift.train_uplift(
        examples_df.where(~is_held_out)
    ), examples_df.where(is_held_out)
    scored = predict(model, scored, uplift.FEATURES, "expected").withColumnRenamed(
        "has_offer", "side"
    )
    scored = predict(
        model,
        scored.withColumn("has_offer", ~col("side")),
        uplift.FEATURES,
        "otherwise",
    ).toPandas()

    def compute_lift(outcome_col, pdf=scored):
        rates = {
            arm: np.average(rows[outcome_col], weights=rows.weight)
            for arm, rows in pdf.groupby("side")
        }
        return rates[True] - rates[False]

    terciles = pd.qcut(
        (scored.expected - scored.otherwise) * np.where(scored.side, 1, -1),
        3,
        labels=False,
    )
    bottom, middle, top = (
        compute_lift("ordered", rows) for _, rows in scored.groupby(terciles)
    )
    assert bottom < middle < top and top - bottom > 0.02
    assert area_under_roc(scored.ordered, scored.expected) > 0.85
    assert compute_lift("expected") == pytest.approx(compute_lift("ordered"), abs=0.02)


def test_uplift_scores_all_users(spark, snapshot):
    scored = predictions.uplift_model(spark, snapshot).toPandas()
    all_users = sql_rows(
        snapshot,
        "SELECT DISTINCT internal_user_id FROM users WHERE internal_user_id IS NOT NULL",
    )
    assert_same_rows(scored[["user_id"]].itertuples(index=False), all_users)
    assert (
        scored.p_with_offer.between(0, 1).all()
        and scored.p_without_offer.between(0, 1).all()
    )


def test_matching_removes_selection_bias(spark):
    rng = random.Random(2)
    assignments = {
        user_id: "Offer"
        for user_id in range(8000)
        if rng.random() < (0.7 if user_id % 2 == 0 else 0.1)
    }
    warehouse = make_population(
        spark,
        8000,
        assignments,
        lambda user_id: rng.random()
        < (0.7 if user_id % 2 == 0 else 0.05) + 0.1 * (user_id in assignments),
    )
    campaigns = make_campaigns(
        spark, template(), template("Controlled", OFFER_AND_HOLDOUT)
    )
    (row,) = matching.compute_matched_lift(
        warehouse["audiences"], campaigns, warehouse
    ).collect()
    assert (row.members, row.matched_members, row.comparison_users) == (
        len(assignments),
        len(assignments),
        8000 - len(assignments),
    )
    assert row.order_rate_lift == pytest.approx(
        0.1, abs=0.03
    ) and row.baseline_gap == pytest.approx(0)
    assert abs(row.gov_lift_per_user - 5) < 3 * row.std_error < 3


def test_matching_excludes_users_treated_by_overlapping_campaigns(spark):
    audience_rows = [
        (name, "Offer", user_id)
        for user_id in range(300)
        for name in [("Winter", "Rival", "Later")[user_id // 100]]
    ]
    warehouse = make_population(spark, 400, {}, lambda user_id: user_id < 200)
    later_template = template(
        "Later",
        OFFER_AND_HOLDOUT,
        start_date="2024-01-15",
        promo_period_end_date="2024-01-21",
    )
    campaigns = make_campaigns(
        spark,
        template(),
        template("Rival", OFFER_AND_HOLDOUT, start_date="2024-01-01"),
        later_template,
    )
    lift_df = matching.compute_matched_lift(
        table(spark, "audiences", audience_rows), campaigns, warehouse
    )
    assert_same_rows(
        lift_df.select("comparison_users", "order_rate_lift", "gov_lift_per_user"),
        [(200, 1.0, 50.0)],
    )


def test_matching_covers_campaigns_without_control_group(spark, sample):
    uncontrolled_sql = f"""SELECT campaign, target_name, count(*) FROM ({load_statement("campaign_members")})
                       JOIN ({load_statement("campaign_runs")}) USING (campaign)
                       WHERE campaign NOT IN (SELECT campaign FROM campaign_templates WHERE test_group = 'Control')
                       GROUP BY ALL"""
    lift_df = predictions.matched_control_lift(spark, sample)
    assert_same_rows(
        lift_df.select("campaign", "target_name", "members"),
        sql_rows(sample, uncontrolled_sql),
    )


def test_lookalikes_are_non_members_similar_to_responders(spark):
    assignments = dict.fromkeys(range(400), "Offer")
    warehouse = make_population(
        spark,
        1000,
        assignments,
        lambda user_id: user_id in assignments and user_id % 2 == 1,
    )
    campaigns = make_campaigns(spark, template(), as_of=date(2024, 1, 14))
    lookalikes_df = lookalikes.build_lookalike_audiences(
        warehouse["audiences"], campaigns, warehouse, share=0.9
    )
    assert_same_rows(
        lookalikes_df.select("campaign", "user_id"),
        [("Winter", user_id) for user_id in range(401, 1000, 2)],
    )
    top_rows = lookalikes.build_lookalike_audiences(
        warehouse["audiences"], campaigns, warehouse, share=0.1
    ).collect()
    assert len(top_rows) == pytest.approx(60, abs=15) and all(
        row.user_id % 2 for row in top_rows
    )


def test_snapshot_lookalikes_are_unique_and_exclude_members(spark, sample):
    keys = [row[:2] for row in predictions.lookalike_audience(spark, sample).collect()]
    assert len(keys) == len(set(keys)) and len({campaign for campaign, _ in keys}) > 10
    assert not set(keys) & set(
        sql_rows(sample, "SELECT campaign, user_id FROM audiences")
    )
