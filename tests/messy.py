"""Generate a synthetic warehouse with a high rate of edge cases.

Values are drawn from small pools to force collisions: tied timestamps, shared email addresses, and multiple boxes
per day. Nullable columns contain some nulls, and the data is skewed so that one user accounts for about a third of
each table.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable, Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from cellgauge.functions.facts import PLAN_KEYS
from cellgauge.operators.kpis import FLAG_METRICS
from cellgauge.sources.schemas import KPI_SWITCHES, TABLE_SCHEMAS

USERS = [7] * 40 + list(range(-2, 80))
EMAILS = [f"user{n}@example.test" for n in range(70)] + [
    "USER1@example.test",
    "user2@example.test ",
    "Ünï@x",
    "ünï@x",
    "",
    " ",
]
DEVICES = [f"{n:020d}" for n in range(70)] + ["1", "", " "]
TARGETS = ["Offer", "Offer Plus", "Cook's [pick]", "Holdout", "Holdout é", "offer"]
# Dates span the DST transition on 10 March. Times fall on both sides of midnight in UTC and in New York.
DAYS = [
    date(2024, 2, 1) + timedelta(days=n)
    for n in (*range(75), 120, 121, 122, 149, 150, 151, 152)
]
TIMES = [
    time(0),
    time(0, 0, 0, 1),
    time(0, 30),
    time(1, 0, 1),
    time(2, 30),
    time(3, 59, 59),
    time(4),
    time(4, 59, 59),
    time(5),
]
RESPONDER_ACTIONS = [
    *FLAG_METRICS,
    *(
        " TRUE ",
        "1",
        "gov>=59.90",
        "gov <> 0",
        "Total_Boxes_Ordered = 1",
        "desserts_ordered<1",
        "num_referrals_sent > 1",
    ),
    *("num_boxes_first_4_weeks <= 2", "ordered_2th_box", "ordered_ds_0913"),
    *("gov > -1", "activated OR true", "activated\n", None),
]
MALFORMED_PLANS = [
    None,
    "",
    "null",
    "[]",
    '{"old_plan_dinners": 2',
    "{'old_plan_dinners': 2}",
]


def write_messy_warehouse(output_dir: Path, seed: int) -> None:
    generator = _MessyDataGenerator(seed)
    table_specs: dict[str, tuple[Callable[[], Sequence], int]] = {
        "audiences": (generator.recipient, 1600),
        "campaign_files": (tuple, 0),
        "users": (generator.account, 90),
        "status_changes": (generator.status_change, 900),
        "boxes": (generator.box, 1500),
        "track_events": (generator.event, 2500),
        "gift_card_orders": (
            lambda: (generator.user(), generator.maybe(generator.instant())),
            100,
        ),
        "referral_invites": (
            lambda: (
                generator.user(),
                generator.pick(EMAILS),
                generator.maybe(generator.instant()),
            ),
            300,
        ),
        "offers": (generator.offer, 300),
        "user_discounts": (generator.grant, 200),
        "discount_redemptions": (generator.redemption, 200),
    }
    tables = {
        "campaign_templates": [
            row
            for number in range(len(RESPONDER_ACTIONS) + 4)
            for row in generator.template(number)
        ]
    }
    for name, (make_row, num_rows) in table_specs.items():
        rows = [
            dict(zip(TABLE_SCHEMAS[name].names, make_row())) for _ in range(num_rows)
        ]
        tables[name] = rows if name == "user_discounts" else rows + rows[::9]
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name])),
            output_dir / f"{name}.parquet",
        )


class _MessyDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)
        self.grants: list[tuple] = []
        self.events: list[tuple] = []

    def maybe(self, value: Any, null_rate: float = 0.05) -> Any:
        return None if self.random.random() < null_rate else value

    def pick(self, values: Sequence, null_rate: float = 0.05) -> Any:
        return self.maybe(self.random.choice(values), null_rate)

    def user(self) -> int | None:
        return self.pick(USERS)

    def instant(self) -> datetime:
        return datetime.combine(self.random.choice(DAYS), self.random.choice(TIMES))

    def template(self, number: int) -> list[dict]:
        start_date = self.random.choice(
            DAYS[10:55] + [date(2024, 6, 1), date(2024, 5, 31)] * 2
        )

        def make_date_str(*day_offsets: int) -> str:
            day = start_date + timedelta(days=self.random.choice(day_offsets))
            return self.random.choice(
                [
                    day.isoformat(),
                    f" {day.month}/{day.day}/{day.year} ",
                    f"{day:%m/%d/%Y}",
                ]
            )

        def make_row(row_no: int) -> dict:
            return {
                **{
                    switch: self.pick(["TRUE", " true", "1", "FALSE", "yes", ""])
                    for switch in KPI_SWITCHES
                },
                "campaign": f"Campaign {number}",
                "row_no": row_no,
                "campaign_name": self.pick(
                    [f" Name {number}", f"../Née [{number}]: 50%", " "]
                ),
                "campaign_short_name": self.pick(
                    [f" Short_{number}", f"short_{number}", "shared", "2nd", ""]
                ),
                "responder_action": (
                    RESPONDER_ACTIONS[number % len(RESPONDER_ACTIONS)]
                    if row_no == 1
                    else "canceled"
                ),
                "start_date": (
                    make_date_str(0)
                    if number < len(RESPONDER_ACTIONS) + 2
                    else self.pick(["2024-02-30", "current_date"])
                ),
                "promo_period_end_date": (
                    make_date_str(0, 6, 13, 20, 20, 27, -3)
                    if number % 9
                    else "current_date"
                ),
                "post_promo_period_end_date": self.pick(
                    [make_date_str(5, 30, 40), make_date_str(30, -1), "2024-3-1", ""]
                ),
                "long_term_end_date": self.pick(
                    [make_date_str(60), " current_date", "CURRENT_DATE"], 0.3
                ),
                "ordered_nth_box": self.pick(
                    ["FALSE", "2", "3,1, 03 ,21", "0, x, 2", "99999999999999999999"]
                ),
                "ordered_ds": self.pick(["false", "2405", " 0913", "TRUE"]),
                "test_group": self.pick(
                    ["Test", "Test", "Test", "Control", "Control", "test"]
                ),
                "segment_group": self.pick(["Light"], 0.8),
                "offer_group": self.pick(["Save 10", "Save 20"], 0.3),
                "target_name": self.pick(TARGETS[:5]),
                "offer_campaign_name": self.pick(
                    ["Deal", "deal"], 1 if number % 2 else 0.3
                ),
                "discount_name": self.pick(
                    ["SAVE10", "SAVE20"], 1 if number % 7 == 0 else 0.2
                ),
                "message_offer": self.pick(
                    [' "Save", now ', "two\nlines", "back\\", "a\r\nb", ""]
                ),
            }

        return [make_row(row_no) for row_no in range(1, 7)]

    def recipient(self) -> tuple:
        number = self.random.randrange(len(RESPONDER_ACTIONS) + 9)
        identifiers = [
            self.user(),
            self.pick(range(70), 0.5),
            self.pick(DEVICES, 0.5),
            self.pick(EMAILS, 0.3),
        ]
        num_null_ids = max(0, number - len(RESPONDER_ACTIONS) - 4)
        return (
            f"Campaign {number}",
            self.random.choice(TARGETS),
            *[None] * num_null_ids,
            *identifiers[num_null_ids:],
        )

    def account(self) -> tuple:
        return (
            self.pick(USERS[35:], 0.1),
            self.pick(DEVICES, 0.5),
            self.pick(range(70), 0.7),
            self.pick(EMAILS, 0.2),
        )

    def status_change(self) -> tuple:
        return (
            self.user(),
            self.maybe(self.instant()),
            self.pick([0, 1, 2, 2, 2, 3, 4]),
            self.instant(),
        )

    def box(self) -> tuple:
        return (
            self.user(),
            self.pick(DAYS),
            self.pick(["2405", "2406", "2407", "2408", "2409", "913"], 0.1),
            self.pick(["normal", "normal", "normal", "special"]),
            self.pick(["delivered", "shipped", "Canceled", "canceled"]),
            self.pick([1, 2, 3, 21]),
            self.pick(
                [
                    Decimal(text)
                    for text in (
                        "59.90",
                        "0.00",
                        "-5.00",
                        "71.64",
                        "1234.50",
                        "99.99",
                        "100.00",
                    )
                ]
            ),
            self.pick([0, 0, 2, -1]),
            self.instant() + timedelta(days=45),
        )

    def event(self) -> tuple:
        delay = timedelta(hours=self.random.choice([0, 0, 0, 1, 2, 720, 721, -1, -2]))
        if self.events and self.random.random() < 0.2:
            *event_fields, sent_at, _, properties = self.random.choice(self.events)
            return (
                *event_fields,
                sent_at,
                (sent_at or self.instant()) + delay,
                properties,
            )
        sent_at = self.instant()
        plan = {
            key: self.pick(
                [2, 3, 4, "2", "3", -1, 2**31 - 1] * 4 + [2**31, 2.5, "many", [2]], 0.02
            )
            for key in PLAN_KEYS
        }
        self.events.append(
            (
                self.random.randrange(12),
                self.random.choice(["web", "web", "ios", "android", "tv"]),
                self.user(),
                self.pick(DEVICES + DEVICES[:1] * 30),
                self.pick(
                    [
                        "Subscription Plan Changed",
                        "Checkout Started",
                        "subscription plan changed",
                    ]
                ),
                self.maybe(sent_at),
                sent_at + delay,
                self.random.choice(
                    [json.dumps(plan)] * 20
                    + [
                        json.dumps({"inner": plan}),
                        json.dumps(plan) + " x",
                        *MALFORMED_PLANS,
                    ]
                ),
            )
        )
        return self.events[-1]

    def offer(self) -> tuple:
        return (
            self.user(),
            self.pick(["Deal", "deal"]),
            self.pick(["SAVE10", "SAVE20"]),
            self.maybe(self.instant(), 0.4),
        )

    def grant(self) -> tuple:
        self.grants.append(
            (len(self.grants), self.pick(["SAVE10", "SAVE20"]), self.user())
        )
        return self.grants[-1]

    def redemption(self) -> tuple:
        grant_id, _, user_id = self.random.choice(self.grants)
        return self.pick([user_id, self.user()]), self.maybe(grant_id)
