"""Test parsing of dates, KPI flags and responder actions in campaign templates."""

from datetime import UTC, date, datetime, timedelta
from zoneinfo import ZoneInfo

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from cellgauge.functions.dates import (
    BUSINESS_TIMEZONE,
    local_day,
    parse_template_date,
    week_offset,
)
from cellgauge.runtime import create_local_df
from cellgauge.sources.schemas import TIMESTAMP_NTZ, TEXT, build_schema
from tests.helpers import assert_same_rows, make_campaigns, template

DST_TRANSITION_TIMESTAMPS = [
    day + timedelta(hours=hours, microseconds=micros)
    for day in (datetime(2024, 3, 10), datetime(2023, 11, 5), datetime(1969, 12, 31))
    for hours in range(31)
    for micros in (-1, 0)
]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.datetimes(datetime(1900, 1, 1), datetime(2100, 1, 1)), max_size=50))
def test_to_local_date_uses_business_timezone(spark, timestamps):
    df = create_local_df(
        spark,
        [{"at": timestamp} for timestamp in timestamps + DST_TRANSITION_TIMESTAMPS],
        build_schema(at=TIMESTAMP_NTZ),
    )
    for timestamp, local_date in df.select("at", local_day("at")).collect():
        assert (
            local_date
            == timestamp.replace(tzinfo=UTC)
            .astimezone(ZoneInfo(BUSINESS_TIMEZONE))
            .date()
        )


def test_parses_template_dates(spark):
    today = date(2024, 6, 30)
    valid_dates = dict.fromkeys(
        [" 2024-01-08 ", "1/8/2024", "01/08/2024"], date(2024, 1, 8)
    ) | {" current_date": today}
    invalid_dates = [
        "2024-1-8",
        "2023-02-29",
        "13/1/2024",
        "1/8/24",
        "2024-01-08\n",
        "0000-01-01",
        "Current_Date",
        "",
        None,
    ]
    expected = valid_dates | dict.fromkeys(invalid_dates)
    df = create_local_df(
        spark, [{"typed": raw_date} for raw_date in expected], build_schema(typed=TEXT)
    )
    assert_same_rows(
        df.select("typed", parse_template_date("typed", today)), expected.items()
    )


@pytest.mark.parametrize(("first_weekday", "expected"), [("SUN", 1), ("MON", 0)])
def test_week_offset_counts_week_boundaries(spark, first_weekday, expected):
    saturday = lit(date(2024, 1, 13))
    sunday = lit(date(2024, 1, 14))
    assert (
        spark.range(1).select(week_offset(saturday, sunday, first_weekday)).first()[0]
        == expected
    )


def test_parses_responder_actions(spark):
    expected_rules = {
        " TRUE ": (None, "=", 1),
        "Reactivated": ("reactivated", "=", 1),
        "gov>99.5": ("gov", ">", 99.5),
        "desserts_ordered  <>  0": ("desserts_ordered", "<>", 0),
        "ordered_03th_box": ("ordered_3rd_box", "=", 1),
        "ordered_ds_913": ("ordered_ds_913", "=", 1),
    }
    expected_rules |= dict.fromkeys(
        [
            "ordered_box",
            "gov",
            "gov != 1",
            "gov > -1",
            "activated = 1",
            "1=1",
            "false",
            "",
            None,
        ]
    )
    specs = make_campaigns(
        spark,
        *(
            template(str(n), responder_action=action)
            for n, action in enumerate(expected_rules)
        )
    ).specs
    assert {
        spec.responder_action: spec.rule for spec in specs.values()
    } == expected_rules


def test_kpis_follow_template_order_with_milestones_last(spark):
    kpi_flags = {
        "num_referrals_sent": "1",
        "aov": " true ",
        "gov": "yes",
        "cancelations": "",
    }
    campaign_template = template(
        ordered_ds=" 0913", ordered_nth_box="21,5, 05 ,0,x,2", **kpi_flags
    )
    milestones = [
        "ordered_21th_box",
        "ordered_5th_box",
        "ordered_2nd_box",
        "ordered_ds_913",
    ]
    assert make_campaigns(spark, campaign_template).specs["Winter"].kpis == [
        "aov",
        "num_referrals_sent",
        *milestones,
    ]
