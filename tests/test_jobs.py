"""Tests for batch job results and for behavior on failure, interruption and rerun."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from cellgauge import SourceError
from cellgauge.functions.dates import DateBounds
from cellgauge.plans import history, restatement
from cellgauge.queries import cells
from cellgauge.queries.snapshot import open_snapshot
from tests.deliveries import ReferenceDelivery, template_bytes
from tests.helpers import (
    assert_same_rows,
    make_campaigns,
    table,
    template,
    make_warehouse,
)

USERS = [
    (1, "01", 101, "a@x"),
    (1, "01", 101, "a@x"),
    (2, "02", 102, "a@x"),
    (None, None, 103, "c@x"),
]
BOXES = [
    (
        1,
        date(2024, 1, 9),
        "2402",
        "normal",
        "shipped",
        1,
        Decimal("60.00"),
        0,
        datetime(2024, 1, 5),
    )
]
AS_OF = date(2024, 2, 1)


def folder(campaign, send_lists, **settings):
    return {
        f"{campaign}/x_template.csv": template_bytes(template(campaign, **settings))
    } | {f"{campaign}/{filename}": content for filename, content in send_lists.items()}


@pytest.fixture(scope="module")
def loads(sample):
    """Map each delivered campaign to its expected audience rows or failure status."""
    delivery = ReferenceDelivery.of_snapshot(sample)
    users = pq.read_table(f"{sample}/users.parquet").to_pylist()
    return {
        campaign: delivery.audience(campaign, users) for campaign in delivery.campaigns
    }


@pytest.fixture(scope="module")
def loaded_rows(loads):
    return [row for rows in loads.values() if isinstance(rows, list) for row in rows]


def test_restatement_of_late_arriving_box_lowers_gov_and_is_idempotent(spark, tmp_path):
    late_box = (
        1,
        date(2024, 1, 8),
        "2402",
        "normal",
        "shipped",
        1,
        Decimal("10.00"),
        0,
        datetime(2024, 1, 20),
    )
    warehouse = make_warehouse(
        spark,
        audiences=[("Winter", "Offer", 1), ("Winter", "Offer", 2)],
        boxes=[*BOXES, late_box],
    )
    campaigns = make_campaigns(spark, template())
    store = restatement.open_order_metrics_store(spark, str(tmp_path))
    with pytest.raises(SourceError):
        restatement.restate_order_metrics(store, campaigns, warehouse)

    restatement.store_order_metrics(
        store, campaigns, warehouse, loaded_before=datetime(2024, 1, 20)
    )
    changes_df = restatement.restate_order_metrics(store, campaigns, warehouse)
    assert_same_rows(
        changes_df.select("user_id", "old_gov", "new_gov"),
        [(1, Decimal("60.00"), Decimal("10.00"))],
    )
    reopened_store = restatement.open_order_metrics_store(spark, str(tmp_path))
    assert (
        restatement.restate_order_metrics(reopened_store, campaigns, warehouse).count()
        == 0
    )
    assert_same_rows(
        reopened_store.read().select("user_id", "gov"),
        [(1, Decimal("10.00")), (2, Decimal("0.00"))],
    )


def test_backfill_overwrites_only_requested_dates(spark, tmp_path):
    late_box = (
        1,
        date(2024, 1, 8),
        "2402",
        "normal",
        "shipped",
        1,
        Decimal("10.00"),
        0,
        datetime(2024, 1, 12, 4),
    )
    store = history.open_history_store(spark, str(tmp_path))
    campaigns = make_campaigns(spark, template())
    for boxes, date_bounds in (
        (BOXES, DateBounds()),
        ([*BOXES, late_box], DateBounds(date(2024, 1, 10), date(2024, 1, 12))),
    ):
        warehouse = make_warehouse(
            spark, audiences=[("Winter", "Offer", 1)], boxes=boxes, status_changes=[]
        )
        history.backfill(
            store, warehouse["audiences"], campaigns, warehouse, date_bounds
        )
    expected = {8: 0, 9: 60, 10: 60, 11: 10, 12: 10, 13: 60, 14: 60}
    assert_same_rows(
        store.read().selectExpr("day(as_of)", "INT(gov)"), expected.items()
    )


def test_kpi_history_handles_null_duplicate_and_late_rows_in_cells_with_same_start_date(
    spark,
):
    short_template = template("Short", promo_period_end_date="2024-01-09")
    long_template = template(
        "Long",
        [{"target_name": "A"}, {"target_name": "B"}],
        promo_period_end_date="2024-01-10",
    )
    jan_1, jan_8, jan_9, jan_10 = (datetime(2024, 1, day, 12) for day in (1, 8, 9, 10))
    warehouse = make_warehouse(
        spark,
        audiences=[
            ("Short", "Offer", 1),
            ("Long", "A", 1),
            *(("Long", "B", user_id) for user_id in (1, 2, 2, None)),
        ],
        boxes=[
            *BOXES * 2,
            (
                1,
                date(2024, 1, 8),
                "2402",
                "normal",
                "shipped",
                1,
                Decimal("10.00"),
                0,
                jan_10,
            ),
            (2, date(2024, 1, 8), None, "normal", "shipped", None, None, None, jan_1),
            (2, None, "2402", "normal", "shipped", 1, Decimal("1.00"), 0, jan_1),
            (None, *BOXES[0][1:]),
        ],
        status_changes=[
            *[(1, jan_1, 0, jan_1), (1, jan_9, 2, jan_10), (2, jan_8, 0, jan_8)] * 2,
            *[
                (2, jan_9, None, jan_9),
                (2, jan_10, 0, jan_10),
                (2, None, 1, jan_9),
                (None, jan_9, 1, jan_9),
            ],
        ],
    )
    history_df = history.compute_kpi_history(
        warehouse["audiences"],
        make_campaigns(spark, short_template, long_template),
        warehouse,
    )
    one_user_kpis = [
        (8, 1, 0, 0, 0, 0, 0, 1),
        (9, 1, 1, 120, 0, 0, 0, 1),
        (10, 1, 1, 10, 0, 0, 1, 0),
    ]
    two_user_kpis = [
        (8, 2, 1, 0, 1, 0, 0, 2),
        (9, 2, 2, 120, 1, 0, 0, 1),
        (10, 2, 2, 10, 1, 0, 1, 1),
    ]
    expected = {
        ("Short", "Offer"): one_user_kpis[:2],
        ("Long", "A"): one_user_kpis,
        ("Long", "B"): two_user_kpis,
    }
    assert_same_rows(
        history_df,
        [
            (*cell, date(2024, 1, day), *kpis)
            for cell, rows in expected.items()
            for day, *kpis in rows
        ],
    )


def test_kpi_history_joins_members_to_each_fact_table_once(
    spark, messy, session_settings
):
    session_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = (
        history.compute_kpi_history(*open_snapshot(spark, messy))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert plan.count("SortMergeJoin") == 2
    assert sum("change_type" in scan for scan in scans) == 1
