"""Tests on small synthetic inputs with hand-computed results, in case the code and its reference share a mistake."""

from datetime import date, datetime
from decimal import Decimal
from math import sqrt

import pytest

from cellgauge.analytics import experiments, results
from cellgauge.operators.audience import get_cell_members
from cellgauge.operators.campaigns import read_settings
from cellgauge.operators.identity import resolve_users
from cellgauge.operators.metrics import measure_members
from cellgauge.operators.sessions import cross_device_sessions
from tests.helpers import (
    assert_same_rows,
    make_campaigns,
    table,
    template,
    make_warehouse,
)

NOON = datetime(2024, 1, 10, 17)
ARMS = [{"target_name": "Offer"}, {"target_name": "Holdout", "test_group": "Control"}]


def box(user_id, day, value, schedule="2402"):
    return (
        user_id,
        date(2024, 1, day),
        schedule,
        "normal",
        "shipped",
        1,
        Decimal(value),
        0,
    )


def measured(spark, num_users, metrics, template_rows=None, **tables):
    """Compute metrics for users 1 to `num_users`, each of whom is a member of every cell."""
    template_rows = template_rows or template()
    audience_rows = [
        ("Winter", cell["target_name"], i + 1)
        for cell in template_rows
        for i in range(num_users)
    ]
    campaigns = make_campaigns(spark, template_rows)
    members_df = get_cell_members(
        table(spark, "audiences", audience_rows * 2), campaigns
    )
    return measure_members(
        members_df, campaigns, make_warehouse(spark, **tables), metrics
    )


def test_metrics_for_gift_cards_invites_and_tied_status_changes(spark):
    metrics = "gift_card_purchase num_referrals_sent sent_referral active_at_end total_boxes_ordered gov".split()
    result_df = measured(
        spark,
        3,
        metrics,
        gift_card_orders=[(1, NOON), (1, NOON), (3, datetime(2024, 1, 15, 5))],
        referral_invites=[
            (1, "a@x", NOON),
            (1, "a@x", datetime(2024, 1, 12)),
            (2, None, NOON),
        ],
        status_changes=[(1, NOON, 0), (1, NOON, 2), (2, NOON, 2)],
        boxes=[box(1, 9, 60), box(1, 9, 15, "2403")],
    )
    one_box = (True, 1, Decimal("75.00"))
    no_boxes = (False, 0, Decimal("0.00"))
    expected = [
        (1, True, 1, True, *one_box),
        (2, False, 0, True, *no_boxes),
        (3, False, 0, False, *no_boxes),
    ]
    assert_same_rows(result_df.select("user_id", *metrics), expected)


def test_plan_change_metrics_ignore_invalid_payloads(spark):
    def make_payload(*values):
        keys = (
            "old_plan_dinners",
            "old_plan_servings",
            "new_plan_dinners",
            "new_plan_servings",
        )
        return (
            "{"
            + ", ".join(f'"{key}": {value}' for key, value in zip(keys, values))
            + "}"
        )

    valid = make_payload(2, 2, 3, 2)
    invalid = [
        valid[:-1],
        f"{valid}]",
        f"{valid}] junk",
        f"{valid}, {valid}",
        f"{valid}, {valid}]",
        f"[{valid}]",
        f"{valid} x",
        "",
        None,
    ]
    payloads = [
        valid,
        make_payload('"3"', '"4"', '"3"', '"2"'),
        make_payload(2, 3, 3, 2),
        *invalid,
    ]
    events = [
        (0, "web", n, None, "Subscription Plan Changed", NOON, NOON, text)
        for n, text in enumerate(payloads, 1)
    ]
    result_df = measured(
        spark, len(payloads), ["upgraded", "downgraded"], track_events=events
    )
    assert_same_rows(
        result_df.filter("upgraded OR downgraded").select("user_id", "upgraded"),
        [(1, True), (2, False)],
    )


def test_app_usage_window_ends_at_start_of_last_day(spark):
    times = [
        datetime(2024, 1, 14),
        datetime(2024, 1, 14, 0, 0, 1),
        datetime(2024, 1, 8),
        datetime(2024, 1, 7, 23),
    ]
    events = [
        (0, "android", None, f"00{user_id}", "App Opened", ts)
        for user_id, ts in enumerate(times, 1)
    ]
    result_df = measured(
        spark,
        4,
        ["used_the_app"],
        track_events=events,
        users=[(n, f"00{n}") for n in range(1, 5)],
    )
    assert_same_rows(result_df.filter("used_the_app").select("user_id"), [(1,), (3,)])


def test_offer_redemption_counts_in_matching_cell_regardless_of_date(spark):
    cells = [
        {
            "target_name": f"Chef's {name}",
            "offer_campaign_name": "Jan",
            "discount_name": name,
        }
        for name in "AB"
    ]
    template_rows = template(cells=cells, long_term_end_date="2024-02-01")
    next_year = datetime(2025, 1, 1)
    offers = [
        (1, "Jan", "A", None),
        (1, "Jan", "A", next_year),
        (2, "Jan", "B", None),
        (2, "Feb", "A", NOON),
    ]
    result_df = measured(spark, 2, ["offer_redeemed"], template_rows, offers=offers)
    assert result_df.count() == 8
    assert_same_rows(
        result_df.filter("offer_redeemed").select("user_id", "target_name"),
        [(1, "Chef's A")] * 2,
    )


def test_discount_counts_when_user_redeems_any_own_grant(spark):
    result_df = measured(
        spark,
        3,
        ["offer_redeemed"],
        template(cells=[{"target_name": "Offer", "discount_name": "A"}]),
        user_discounts=[(10, "A", 1), (11, "A", 1), (12, "A", 2), (13, "B", 3)],
        discount_redemptions=[(1, 11), (1, 11), (3, 12), (3, 13)],
    )
    assert_same_rows(
        result_df.select("user_id", "offer_redeemed"),
        [(1, True), (2, False), (3, False)],
    )


def test_resolve_users_uses_one_join_key_per_campaign(spark):
    external_id = "00000000000000000007"
    audience_rows = [
        ("Ids", "T", 5),
        ("Ids", "T", None, None, None, "a@x"),
        ("Mail", "T", None, None, None, "a@x"),
    ]
    audience_rows += [
        ("App", "T", None, None, external_id),
        ("App", "T", None, None, "7"),
        ("Blank", "T"),
    ]
    resolved_df = resolve_users(
        table(spark, "audiences", audience_rows),
        table(spark, "users", [(1, external_id, None, "a@x")]),
    )
    expected = [("Ids", 5), ("Ids", None), ("Mail", 1), ("App", 1), ("App", None)]
    assert_same_rows(resolved_df.select("campaign", "user_id"), expected)


def test_nth_box_setting_parses_with_or_without_spaces(spark):
    template_rows = [
        row
        for setting in ("5,10", "5, 10", "5")
        for row in template(setting, ordered_nth_box=setting)
    ]
    kpis = dict(
        read_settings(table(spark, "campaign_templates", template_rows))
        .select("campaign", "kpis")
        .collect()
    )
    assert kpis["5,10"] == kpis["5, 10"] == [*kpis["5"], "ordered_10th_box"] and kpis[
        "5"
    ] == ["ordered_5th_box"]


@pytest.fixture(scope="module")
def experiment(spark):
    """Build a small experiment with known spend per user.

    Test users spend 0, 10 and 20 in the pre-period and 0, 30 and 60 in the promotion.
    Control users spend 0 and 10 in both periods.
    """
    audience_rows = [("Winter", "Offer", user_id) for user_id in (1, 2, 3, 9)] + [
        ("Winter", "Holdout", user_id) for user_id in (4, 5, 9)
    ]
    pre_period_boxes = [
        box(2, 2, 10, "2401"),
        box(3, 2, 20, "2401"),
        box(5, 2, 10, "2401"),
    ]
    promo_boxes = [box(2, 9, 30), box(3, 9, 60), box(5, 9, 10), box(9, 9, 999)]
    warehouse = make_warehouse(
        spark,
        audiences=audience_rows,
        boxes=pre_period_boxes + promo_boxes,
        status_changes=[],
    )
    return (
        warehouse["audiences"],
        make_campaigns(spark, template(cells=ARMS)),
        warehouse,
    )


def test_response_lift(experiment):
    z_score = (1 / 6) / sqrt(0.2)
    margin = 1.96 * sqrt(2 / 27 + 1 / 8)
    expected = [("Winter", "Offer", 3, 2, 2 / 3, 0.5, 1 / 6, z_score, margin)]
    assert_same_rows(experiments.compute_response_lift(*experiment), expected)


def test_incremental_order_value(experiment):
    expected = [
        (
            "Winter",
            "Offer",
            "promo_period",
            3,
            2,
            30.0,
            5.0,
            25.0,
            75.0,
            sqrt(900 / 3 + 50 / 2),
        )
    ]
    assert_same_rows(experiments.compute_incremental_value(*experiment), expected)


def test_pre_period_balance(experiment):
    box_stats = (2 / 3, 0.5, (1 / 6) / sqrt(5 / 12))
    assert_same_rows(
        experiments.compute_pre_period_balance(*experiment).drop(
            "campaign", "target_name"
        ),
        [
            ("lifetime_boxes", *box_stats),
            ("boxes_56d", *box_stats),
            ("gov_56d", 10.0, 5.0, 5 / sqrt(75)),
            ("active_before", 0.0, 0.0, None),
        ],
    )


def test_cuped_lift(experiment):
    # Across all five users, the sums of squares are 280 (pre-period) and 2600 (promotion).
    # The sum of cross products is 800.
    expected = [
        ("Winter", "Offer", 800 / 280, 800**2 / 280 / 2600, 25.0, 25 - 5 * 800 / 280)
    ]
    assert_same_rows(experiments.compute_cuped_lift(*experiment), expected)


def test_last_touch_attribution(spark):
    warehouse = make_warehouse(
        spark,
        audiences=[("Winter", "Offer", 1), ("Flash", "Offer", 1)],
        boxes=[box(1, 9, 40), box(1, 12, 60)],
    )
    campaigns = make_campaigns(
        spark, template(), template("Flash", start_date="2024-01-11")
    )
    expected = [
        ("Winter", 2, Decimal("100.00"), 1, Decimal("40.00"), 70.0),
        ("Flash", 1, Decimal("60.00"), 1, Decimal("60.00"), 30.0),
    ]
    assert_same_rows(
        results.attribute_orders(warehouse["audiences"], campaigns, warehouse), expected
    )


def test_acquired_subscriber_survival(spark):
    activations = [(user_id, NOON, 0) for user_id in (1, 2, 3, 4)]
    cancellations = [
        (1, datetime(2024, 1, 20, 17), 2),
        (2, datetime(2024, 2, 9, 17), 2),
        (3, NOON, 2),
    ]
    warehouse = make_warehouse(
        spark,
        audiences=[("Winter", "Offer", n) for n in range(6)],
        status_changes=activations + cancellations,
    )
    survival_df = results.compute_acquired_subscriber_survival(
        warehouse["audiences"], make_campaigns(spark, template()), warehouse
    )
    expected = [(10, 4, 1, 0, 0.75), (30, 3, 1, 0, 0.5), (172, 2, 0, 2, 0.5)]
    assert_same_rows(survival_df.drop("campaign", "target_name"), expected)


def test_session_ends_when_inactivity_exceeds_thirty_minutes(spark):
    at_timeout = datetime(2024, 1, 10, 17, 30)
    after_timeout = datetime(2024, 1, 10, 18, 0, 1)
    events = [
        (1, "web", 7, None, "Page Viewed", NOON),
        (2, "ios", None, "07", "Checkout Started", at_timeout),
        (2, "ios", None, "07", "Checkout Started", at_timeout),
        (3, "web", 7, None, "Page Viewed", after_timeout),
    ]
    sessions_df = cross_device_sessions(
        table(spark, "track_events", events),
        table(spark, "users", [(7, "07"), (8, "07")]),
    )
    assert_same_rows(
        sessions_df,
        [
            (7, NOON, at_timeout, 2, 2, True),
            (7, after_timeout, after_timeout, 1, 1, False),
        ],
    )
