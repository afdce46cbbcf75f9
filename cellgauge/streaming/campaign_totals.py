"""Running totals per cell and period, updated incrementally as facts arrive.

Audiences and periods are fixed the first time a job runs in its folder. Each batch computes metrics only for the
members it contains, using the same operators as the report, and adds the delta to the stored totals. Tables that
grow with the number of customers are hash-bucketed by user, and a batch reads only its users' buckets.
"""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from cellgauge.functions.facts import PLAN_CHANGED, is_live_box
from cellgauge.operators.audience import CELL_KEYS, get_cell_members
from cellgauge.operators.campaigns import Campaigns
from cellgauge.operators.identity import build_account_lookup
from cellgauge.operators.kpis import get_source_metric
from cellgauge.operators.metrics import measure_members
from cellgauge.runtime import (
    broadcast_keys,
    by_user,
    materialize_with_aggregates,
    prefilter_by_keys,
)
from cellgauge.sources.schemas import (
    INT,
    LONG,
    MONEY,
    TABLE_SCHEMAS,
    TEXT,
    conform_to_schema,
    build_schema,
)
from cellgauge.sources.stored import MAX_WRITES, KeyedTable, StoredTable
from cellgauge.sources.warehouse import Warehouse
from cellgauge.streaming.job import StreamingJob, needs_batch

# The bucket count cannot change once a job's folder is initialized. Aim for a few hundred megabytes per bucket.
NUM_BUCKETS = 16

CELL_PERIOD_KEY = [*CELL_KEYS, "period_name"]
_CELL_SCHEMA = build_schema(campaign=TEXT, target_name=TEXT)
_MEMBER_PERIOD_SCHEMA = build_schema(_CELL_SCHEMA, period_name=TEXT, user_id=LONG)
# None of these metrics depends on a box's sequence number or load time.
_STORED_BOX_SCHEMA = build_schema(
    field
    for field in TABLE_SCHEMAS["boxes"]
    if field.name not in ("nth_delivery", "loaded_at")
)


class _RunningTotals(StreamingJob):
    names: tuple[str, ...]

    def __init__(
        self,
        folder: str,
        campaigns: Campaigns,
        warehouse: Warehouse,
        buckets: int,
        max_writes: int,
    ):
        super().__init__(warehouse.spark, folder)
        self.campaigns = campaigns
        self.warehouse = warehouse
        self.max_writes = max_writes
        self.figures = {name: MONEY if name == "gov" else LONG for name in self.names}
        self.totals = StoredTable(
            self.spark,
            f"{folder}/totals",
            build_schema(_CELL_SCHEMA, period_name=TEXT, **self.figures),
        )
        self.members = self._table("members", build_schema(_CELL_SCHEMA, user_id=LONG))
        self.buckets = int(self.members.version().progress or buckets)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        if not self.totals.version().number:
            self.set_up()
            cell_periods_df = (
                self.members.read()
                .select(*CELL_KEYS)
                .distinct()
                .join(self.campaigns.periods(), "campaign")
            )
            self.totals.replace(
                cell_periods_df.withColumns(dict.fromkeys(self.names, lit(0)))
            )
        return stream_df

    def set_up(self) -> None:
        """Write the static tables that stay fixed across batches."""
        members_df = get_cell_members(self.warehouse["audiences"], self.campaigns)
        self.members.replace(self._bucketed(members_df), progress=str(self.buckets))

    def apply(self, batch_df: DataFrame, batch_no: int) -> None:
        if needs_batch(self.totals, batch_no):
            combined_df = self.totals.read().union(
                conform_to_schema(
                    self.difference(batch_df, batch_no), self.totals.schema
                )
            )
            totals_df = combined_df.groupBy(*CELL_PERIOD_KEY).agg(
                *(F.sum(name).alias(name) for name in self.names)
            )
            self.totals.replace(totals_df, progress=batch_no)

    @abstractmethod
    def difference(self, batch_df: DataFrame, batch_no: int) -> DataFrame:
        """Return the delta rows to add to the totals. The result must be the same if the batch is replayed."""

    def _table(self, name: str, schema: StructType) -> StoredTable:
        path = f"{self.folder}/{name}"
        return StoredTable(
            self.spark,
            path,
            build_schema(schema, bucket=INT),
            "bucket",
            self.max_writes,
        )

    def _bucketed(self, rows: DataFrame, key: str = "user_id") -> DataFrame:
        return rows.withColumn("bucket", pmod(xxhash64(key), lit(self.buckets)))

    def _touched(
        self, rows: DataFrame, key: str = "user_id", **agg_exprs: Column
    ) -> tuple[DataFrame, list[int]]:
        """Return the distinct non-null keys in `rows`, with `agg_exprs` computed per key, and their buckets."""
        aggregates = [aggregate.alias(name) for name, aggregate in agg_exprs.items()]
        distinct_df = (
            rows.groupBy(key).agg(*aggregates)
            if aggregates
            else rows.select(key).distinct()
        )
        distinct_df = self._bucketed(distinct_df.dropna(subset=key), key)
        keys_df, stats = materialize_with_aggregates(
            distinct_df, "touched", buckets=collect_set("bucket")
        )
        return keys_df.drop("bucket"), list(stats["buckets"])


class CampaignOrders(_RunningTotals):
    """Maintains totals of buyers, boxes, order value and dessert boxes from a stream of boxes.

    A late box can supersede one that was already counted, so boxes are stored and each batch recomputes its
    buyers' metrics, which are saved in `measured`. The new metrics are added to the totals and the previous
    ones subtracted, which avoids joining old and new values per member.
    """

    names = ("buyers", "total_boxes_ordered", "gov", "desserts_ordered")

    def __init__(
        self,
        folder: str,
        campaigns: Campaigns,
        warehouse: Warehouse,
        buckets: int = NUM_BUCKETS,
        max_writes: int = MAX_WRITES,
    ):
        super().__init__(folder, campaigns, warehouse, buckets, max_writes)
        self.boxes = self._table("boxes", _STORED_BOX_SCHEMA)
        schema = build_schema(
            _MEMBER_PERIOD_SCHEMA, bucket=INT, batch_no=LONG, **self.figures
        )
        key = ["user_id", *CELL_PERIOD_KEY, "bucket"]
        self.measured = KeyedTable(
            self.spark, f"{folder}/measured", schema, key, "bucket", max_writes
        )

    def difference(self, batch_df: DataFrame, batch_no: int) -> DataFrame:
        new_boxes_df = batch_df.filter(
            is_live_box() & self.campaigns.span().holds("delivery_date")
        )
        new_boxes_df = new_boxes_df.withColumn(
            "user_id", col("internal_user_id")
        ).filter("user_id IS NOT NULL")
        buyers, buckets = self._touched(
            new_boxes_df,
            first_day=F.min("delivery_date"),
            last_day=F.max("delivery_date"),
        )
        buyer_keys_df = broadcast_keys(buyers.select("user_id"))
        if needs_batch(self.boxes, batch_no):
            self.boxes.append(self._bucketed(new_boxes_df), batch_no)
        if needs_batch(self.measured, batch_no):
            self.measured.upsert(
                self._measure(buyers, buyer_keys_df, buckets).withColumn(
                    "batch_no", lit(batch_no)
                ),
                batch_no,
            )
        # Boxes are append-only, so a buyer never drops out and this batch's upsert supersedes every one of these rows.
        previous_df = self.measured.read(
            buckets,
            among=lambda rows: self._affected(
                rows.filter(col("batch_no") < batch_no), buyers, buyer_keys_df
            ),
        )
        return self.measured.last_upsert(buckets).union(
            previous_df.withColumns({name: -col(name) for name in self.names})
        )

    def _measure(
        self, buyers: DataFrame, buyer_keys_df: DataFrame | None, buckets: list[int]
    ) -> DataFrame:
        """Compute metrics for the affected members. Periods without orders are omitted, as their metrics are all zero."""
        members_df = self._affected(self.members.read(buckets), buyers, buyer_keys_df)
        boxes_df = conform_to_schema(
            prefilter_by_keys(
                self.boxes.read(buckets), "internal_user_id", buyer_keys_df
            ),
            TABLE_SCHEMAS["boxes"],
        )
        metrics_df = measure_members(
            members_df,
            self.campaigns,
            self.warehouse.replacing(boxes=boxes_df),
            self.names[1:],
        )
        return metrics_df.filter("total_boxes_ordered > 0").withColumn("buyers", lit(1))

    def _affected(
        self, rows: DataFrame, buyers: DataFrame, buyer_keys_df: DataFrame | None
    ) -> DataFrame:
        """Filter to the buyers' rows in campaigns that overlap their new boxes' date range. No other rows can change."""
        campaign_dates_df = self.campaigns.calendar.select(
            "campaign", "start_date", "last_end_date"
        )
        with_dates_df = by_user(
            prefilter_by_keys(rows, "user_id", buyer_keys_df).join(
                campaign_dates_df, "campaign"
            )
        )
        join_condition = expr(
            "user_id = buyer AND first_day <= last_end_date AND last_day >= start_date"
        )
        return with_dates_df.join(
            buyers.withColumnRenamed("user_id", "buyer"), join_condition, "left_semi"
        ).select(*rows.columns)


class CampaignEngagement(_RunningTotals):
    """Maintains counts of upgraders, downgraders and app users from a stream of events.

    These flags never revert to false, so the job stores only the members already `counted`, not the events.
    """

    names = ("total_upgrades", "total_downgrades", "total_using_the_app")

    def __init__(
        self,
        folder: str,
        campaigns: Campaigns,
        warehouse: Warehouse,
        buckets: int = NUM_BUCKETS,
        max_writes: int = MAX_WRITES,
    ):
        super().__init__(folder, campaigns, warehouse, buckets, max_writes)
        self.counted = self._table(
            "counted", build_schema(_MEMBER_PERIOD_SCHEMA, metric=TEXT, batch_no=LONG)
        )
        self.devices = self._table(
            "devices", build_schema(external_id=TEXT, user_id=LONG)
        )

    def set_up(self) -> None:
        super().set_up()
        self.devices.replace(
            self._bucketed(
                build_account_lookup(self.warehouse["users"], "external_id"),
                "external_id",
            )
        )

    def difference(self, batch_df: DataFrame, batch_no: int) -> DataFrame:
        warehouse = self.warehouse.replacing(track_events=batch_df)
        app_events_df = warehouse.app_events().withColumnRenamed(
            "external_user_id", "external_id"
        )
        device_ids_df, buckets = self._touched(app_events_df, "external_id")
        device_users_df = self.devices.read(buckets).join(
            device_ids_df, "external_id", "left_semi"
        )
        plan_changes_df = warehouse.web_events().filter(col("event") == PLAN_CHANGED)
        users, buckets = self._touched(
            device_users_df.select("user_id").union(plan_changes_df.select("user_id"))
        )
        if needs_batch(self.counted, batch_no):
            accounts_df = conform_to_schema(
                device_users_df.withColumnRenamed("user_id", "internal_user_id"),
                TABLE_SCHEMAS["users"],
            )
            flags_df = self._new_flags(
                users, buckets, warehouse.replacing(users=accounts_df)
            )
            self.counted.append(
                flags_df.withColumn("batch_no", lit(batch_no)), batch_no
            )
        count_exprs = [
            count_if(col("metric") == get_source_metric(name)).alias(name)
            for name in self.names
        ]
        return (
            self.counted.read(buckets)
            .filter(col("batch_no") == batch_no)
            .groupBy(*CELL_PERIOD_KEY)
            .agg(*count_exprs)
        )

    def _new_flags(
        self, users: DataFrame, buckets: list[int], warehouse: Warehouse
    ) -> DataFrame:
        metrics = [get_source_metric(name) for name in self.names]
        members_df = by_user(
            self.members.read(buckets).join(users, "user_id", "left_semi")
        )
        counted_df = self.counted.read(buckets).join(users, "user_id", "left_semi")
        return (
            measure_members(members_df, self.campaigns, warehouse, metrics)
            .unpivot(
                ["user_id", *CELL_PERIOD_KEY, "bucket"], metrics, "metric", "is_set"
            )
            .filter("is_set")
            .join(counted_df, ["user_id", *CELL_PERIOD_KEY, "metric"], "left_anti")
        )
