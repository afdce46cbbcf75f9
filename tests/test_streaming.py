"""Test that streaming jobs match batch results regardless of arrival order or restarts."""

import os
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit, xxhash64

from cellgauge import runtime
from cellgauge.queries import streams
from cellgauge.queries.snapshot import open_snapshot
from cellgauge.queries.statements import load_statement
from cellgauge.sources.stored import KeyedTable, StoredTable
from cellgauge.streaming import campaign_totals
from cellgauge.streaming.app_sessions import AppSessions
from cellgauge.streaming.campaign_totals import CampaignEngagement, CampaignOrders
from cellgauge.streaming.events import EventIngest
from cellgauge.streaming.redemptions import RedemptionOrders
from cellgauge.streaming.replay import replay_as_stream
from cellgauge.streaming.subscriptions import SubscriptionState
from tests.deliveries import ReferenceDelivery
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    make_campaigns,
    sql_rows,
    table,
    template,
    make_warehouse,
)


@pytest.fixture
def inputs(spark, messy):
    return open_snapshot(spark, messy)


@pytest.fixture
def run_with_stops(monkeypatch):
    """Return a runner that injects a failure after each write in a job's second micro-batch and restarts the job."""
    original_replace = StoredTable.replace

    def replace_then_fail(self, rows, partitions=None, progress=None):
        original_replace(self, rows, partitions, progress)
        if progress == 1:
            raise RuntimeError("stopped on purpose")

    def run(make_job, *input_streams):
        for restarts in count():
            job = make_job()
            try:
                job.catch_up(*input_streams)
            except StreamingQueryException as error:
                assert "stopped on purpose" in str(error) and restarts < 5
            else:
                assert restarts > 0
                return job

    monkeypatch.setattr(StoredTable, "replace", replace_then_fail)
    return run


def replay_out_of_order(df):
    return replay_as_stream(
        df.withColumn("arrival", xxhash64(*df.columns)), "arrival"
    ).drop("arrival")


def summarize_delivery(delivery):
    paths_by_cell = defaultdict(list)
    for path in delivery.lists:
        paths_by_cell[delivery.cell_of(path)].append(path)
    for (campaign, target), paths in paths_by_cell.items():
        recipients = [
            recipient for path in paths for recipient in delivery.recipients(path)
        ]
        distinct_counts = [
            len({recipient[column] for recipient in recipients} - {None})
            for column in (0, 3)
        ]
        if target:
            yield campaign, target, len(paths), sum(
                delivery.sheet(path) is None for path in paths
            ), len(recipients), *distinct_counts


def test_replay_delivers_all_rows_in_order(spark, tmp_path):
    batches = []
    writer = replay_as_stream(
        spark.range(900, numPartitions=5), "id"
    ).writeStream.option("checkpointLocation", str(tmp_path))
    writer.foreachBatch(
        lambda batch_df, _: batches.append(sorted(row.id for row in batch_df.collect()))
    ).trigger(availableNow=True).start().awaitTermination()
    assert len(batches) == 3 and sum(batches, []) == list(range(900))


def test_send_list_intake(spark, sample):
    assert_same_rows(
        streams.stream_send_list_intake(spark, sample),
        summarize_delivery(ReferenceDelivery.of_snapshot(sample)),
    )


def test_event_ingest(spark, messy, inputs, tmp_path, run_with_stops):
    events_df = inputs.warehouse["track_events"]
    job = run_with_stops(
        lambda: EventIngest(spark, str(tmp_path)), replay_out_of_order(events_df)
    )
    assert_matches_sql(job.daily_volume(), messy, load_statement("stream_event_ingest"))
    accepted_sql = f"({load_statement('accepted_events')})"
    deduplicated_rows = sql_rows(
        messy,
        f"SELECT * REPLACE (min(received_at) AS received_at) FROM {accepted_sql} GROUP BY ALL",
    )
    assert_same_rows(job.landed.read().drop("local_day"), deduplicated_rows)
    assert_same_rows(
        job.rejected.read().drop("reason"),
        sql_rows(messy, f"FROM track_events EXCEPT ALL FROM {accepted_sql}"),
    )


def make_event_row(message_id, day, minute, external_id=None, name="Page Viewed"):
    client_timestamp = day and datetime(2024, 1, day, 12)
    return (
        message_id,
        "web",
        None,
        external_id,
        name,
        client_timestamp,
        datetime(2024, 1, day or 1, 12, minute),
        None,
    )


def test_event_ingest_materializes_only_rejected_rows_and_possible_duplicates(
    spark, tmp_path, monkeypatch
):
    materialized_counts = set()
    original_materialize = runtime.materialize

    def spy_materialize(rows, label):
        materialized_df = original_materialize(rows, label)
        materialized_counts.add(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(runtime, "materialize", spy_materialize)
    job = EventIngest(spark, str(tmp_path))
    job.apply(
        table(
            spark,
            "track_events",
            [
                make_event_row(0, None, 0),
                *(make_event_row(n, 9, 0) for n in range(1, 9)),
            ],
        ),
        0,
    )
    assert max(materialized_counts) == 1 and job.landed.read().count() == 8


def test_event_ingest_handles_nulls_and_out_of_order_duplicates(spark, tmp_path):
    # Spark skips nulls when hashing, so these two distinct messages have the same hash.
    event = make_event_row(3, 9, 5, "x", None)
    colliding_event = make_event_row(3, 9, 1, None, "x")
    no_timestamp_event = make_event_row(4, None, 0)
    unrelated_event = make_event_row(5, 9, 0)
    first_batch = [
        make_event_row(1, 9, 5),
        make_event_row(None, 10, 5),
        event,
        unrelated_event,
        no_timestamp_event,
        no_timestamp_event,
    ]
    second_batch = [
        make_event_row(1, 9, 2),
        make_event_row(1, 9, 7),
        make_event_row(None, 10, 6),
        make_event_row(1, 11, 0),
        colliding_event,
    ] * 2
    job = EventIngest(spark, str(tmp_path))
    for batch_id, events in [
        (0, first_batch),
        (1, second_batch),
        (1, second_batch),
        (2, []),
    ]:
        job.apply(table(spark, "track_events", events), batch_id)
    expected = [
        make_event_row(1, 9, 2),
        make_event_row(None, 10, 5),
        make_event_row(1, 11, 0),
        event,
        colliding_event,
        unrelated_event,
    ]
    assert_same_rows(job.landed.read().drop("local_day"), expected)
    assert_same_rows(job.rejected.read(), [(*no_timestamp_event, "no_client_time")] * 2)


def test_subscription_state(spark, messy, inputs, tmp_path, run_with_stops):
    job = run_with_stops(
        lambda: SubscriptionState(spark, str(tmp_path)),
        replay_out_of_order(inputs.warehouse["status_changes"]),
    )
    assert_matches_sql(
        job.states.read(), messy, load_statement("stream_subscription_state")
    )


def test_campaign_orders(messy, inputs, tmp_path, run_with_stops):
    _, campaigns, warehouse = inputs
    job = run_with_stops(
        lambda: CampaignOrders(str(tmp_path), campaigns, warehouse),
        replay_out_of_order(warehouse["boxes"]),
    )
    assert_matches_sql(
        job.totals.read(), messy, load_statement("stream_campaign_orders")
    )


def test_campaign_engagement(messy, inputs, tmp_path, run_with_stops):
    _, campaigns, warehouse = inputs
    job = run_with_stops(
        lambda: CampaignEngagement(str(tmp_path), campaigns, warehouse),
        replay_out_of_order(warehouse["track_events"]),
    )
    assert_matches_sql(
        job.totals.read(), messy, load_statement("stream_campaign_engagement")
    )


def test_redemption_orders(spark, messy, inputs, tmp_path, run_with_stops):
    input_streams = (
        replay_out_of_order(inputs.warehouse[name]) for name in ("offers", "boxes")
    )
    job = run_with_stops(lambda: RedemptionOrders(spark, str(tmp_path)), *input_streams)
    assert_matches_sql(
        job.matches.read(), messy, load_statement("stream_redemption_orders")
    )


def test_app_sessions(spark, messy, inputs, tmp_path, run_with_stops):
    job = run_with_stops(
        lambda: AppSessions(spark, str(tmp_path)),
        replay_out_of_order(inputs.warehouse["track_events"]),
    )
    assert_matches_sql(job.sessions(), messy, load_statement("stream_app_sessions"))


@pytest.fixture
def opened(monkeypatch):
    """Record which partitions are read, keyed by table name."""
    partitions_by_table = defaultdict(set)
    original_folders = StoredTable.folders

    def spy_folders(self, partitions=None):
        folders = original_folders(self, partitions)
        partitions_by_table[self.path.rpartition("/")[2]].update(
            folder.rpartition("=")[2] for folder in folders if self.partition_by
        )
        return folders

    monkeypatch.setattr(StoredTable, "folders", spy_folders)
    return partitions_by_table


def get_max_writes_per_partition(*tables):
    return max(
        max(Counter(stored_table.version().folders.values()).values())
        for stored_table in tables
    )


def test_append_compacts_only_partitions_exceeding_max_writes(spark, tmp_path, opened):
    stored_table = StoredTable(
        spark,
        str(tmp_path),
        spark.range(0).withColumn("day", lit("")).schema,
        "day",
        max_writes=4,
    )
    for row_id in range(20):
        stored_table.append(
            spark.sql(
                f"SELECT {row_id} AS id, '{'busy' if row_id else 'quiet'}' AS day"
            )
        )
        assert get_max_writes_per_partition(stored_table) <= 4
    assert list(opened.values()) == [{"busy"}]
    assert sorted(row.id for row in stored_table.read().collect()) == list(range(20))


def test_box_batch_reads_only_affected_bucket(spark, tmp_path, opened):
    warehouse = make_warehouse(
        spark, audiences=[("Winter", "Offer", user_id) for user_id in range(40)]
    )
    job = CampaignOrders(
        str(tmp_path),
        make_campaigns(spark, template()),
        warehouse,
        buckets=8,
        max_writes=2,
    )
    job.prepare(None)
    for batch_id, (user_id, day) in enumerate([(2, 9), (1, 13), (1, 12), (1, 11)]):
        opened.clear()
        box = (
            user_id,
            date(2024, 1, day),
            "2402",
            "normal",
            "shipped",
            1,
            Decimal(day),
            0,
        )
        job.apply(table(spark, "boxes", [box]), batch_id)
        assert (
            len(set().union(*opened.values())) == 1
            and get_max_writes_per_partition(job.boxes, job.measured) <= 2
        )
    assert_same_rows(
        job.totals.read().select(*job.names), [(2, 2, Decimal("20.00"), 0)]
    )


def make_box_row(user_id, day, gov, schedule="2402", kind="normal", status="shipped"):
    return user_id, day, schedule, kind, status, 1, gov and Decimal(gov), 0


def test_box_batch_recomputes_only_campaigns_overlapping_its_dates(
    spark, tmp_path, monkeypatch
):
    members_per_call = []
    original_measure_members = campaign_totals.measure_members

    def spy_measure_members(members, *args):
        members_per_call.append(
            sorted((row.campaign, row.user_id) for row in members.collect())
        )
        return original_measure_members(members, *args)

    monkeypatch.setattr(campaign_totals, "measure_members", spy_measure_members)
    spring_template = template(
        "Spring", start_date="2024-04-01", promo_period_end_date="2024-04-07"
    )
    audience_rows = [
        (campaign, "Offer", user_id)
        for campaign in ("Winter", "Spring")
        for user_id in (1, 2)
    ]
    job = CampaignOrders(
        str(tmp_path),
        make_campaigns(spark, template(), spring_template),
        make_warehouse(spark, audiences=audience_rows),
    )
    job.prepare(None)
    job.apply(
        table(
            spark,
            "boxes",
            [
                make_box_row(1, date(2024, 1, 14), 10),
                make_box_row(2, date(2024, 4, 1), 20),
            ],
        ),
        0,
    )
    job.apply(table(spark, "boxes", [make_box_row(2, date(2024, 1, 8), 40)]), 1)
    assert members_per_call == [[("Spring", 2), ("Winter", 1)], [("Winter", 2)]]
    assert_same_rows(
        job.totals.read().select("campaign", "buyers", "gov"),
        [("Winter", 2, 50), ("Spring", 1, 20)],
    )


@pytest.mark.parametrize("broadcast", [True, False])
def test_order_totals_handle_nulls_duplicates_and_superseded_boxes(
    spark, tmp_path, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr(campaign_totals, "broadcast_keys", lambda values: None)
    warehouse = make_warehouse(
        spark,
        audiences=[("Winter", "Offer", user_id) for user_id in (1, 1, 2, 3, None)],
    )
    job = CampaignOrders(
        str(tmp_path),
        make_campaigns(spark, template()),
        warehouse,
        buckets=1,
        max_writes=1,
    )
    job.prepare(None)
    early_date = date(2024, 1, 9)
    late_date = date(2024, 1, 12)
    boxes_with_nulls = [
        make_box_row(None, late_date, 1),
        make_box_row(3, None, 1),
        make_box_row(3, late_date, 1, status=None),
        make_box_row(1, early_date, 5, kind=None),
    ]
    batches = [
        (
            [
                make_box_row(1, late_date, 30),
                make_box_row(1, late_date, 30),
                make_box_row(2, late_date, None, schedule=None),
                *boxes_with_nulls,
            ],
            (2, 2, 60, 0),
        ),
        ([], (2, 2, 60, 0)),
        (
            [
                make_box_row(1, early_date, 10),
                make_box_row(3, early_date, 7, kind="special"),
            ],
            (2, 2, 15, 0),
        ),
    ]
    for batch_id, (boxes, expected) in enumerate(batches):
        job.apply(table(spark, "boxes", boxes), batch_id)
        assert_same_rows(job.totals.read().select(*job.names), [expected])


def test_last_upsert_is_read_without_shuffle(spark, tmp_path):
    initial_df = spark.range(4).withColumn("value", lit("old"))
    keyed_table = KeyedTable(
        spark, str(tmp_path), initial_df.schema, ["id"], max_writes=1
    )
    keyed_table.upsert(initial_df)
    keyed_table.upsert(
        spark.range(2).selectExpr("id", "'new' AS value", "id = 0 AS deleted")
    )
    assert_same_rows(keyed_table.last_upsert(), [(1, "new")])
    assert (
        "Exchange"
        not in keyed_table.last_upsert()._jdf.queryExecution().executedPlan().toString()
    )


def test_event_batch_reads_only_affected_buckets_and_months(spark, tmp_path, opened):
    user_ids = range(40)
    warehouse = make_warehouse(
        spark,
        audiences=[("Winter", "Offer", user_id) for user_id in user_ids],
        users=[(user_id, str(user_id)) for user_id in user_ids],
    )
    campaigns = make_campaigns(spark, template(promo_period_end_date="current_date"))
    engagement_job = CampaignEngagement(
        f"{tmp_path}/engagement", campaigns, warehouse, buckets=8, max_writes=2
    )
    engagement_job.prepare(None)
    sessions_job = AppSessions(spark, f"{tmp_path}/visits", max_writes=2)
    for batch_id, (user_id, month) in enumerate([(1, 1), (2, 3), (2, 3), (2, 3)]):
        opened.clear()
        event_time = datetime(2024, month, 10) + timedelta(minutes=20 * batch_id)
        events_df = table(
            spark,
            "track_events",
            [
                (
                    batch_id,
                    "ios",
                    None,
                    str(user_id),
                    "App Opened",
                    event_time,
                    event_time,
                )
            ],
        )
        for job in (engagement_job, sessions_job):
            job.apply(job.prepare(events_df), batch_id)
        assert (
            max(map(len, opened.values())) == 1
            and get_max_writes_per_partition(sessions_job.events, sessions_job.visits)
            <= 2
        )
    assert_same_rows(engagement_job.totals.read().select("total_using_the_app"), [(2,)])
    assert_same_rows(
        sessions_job.sessions().select("external_user_id", "messages"),
        [("1", 1), ("2", 3)],
    )
