"""Streaming join of offer redemptions to subsequent box deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, lit, trunc

from cellgauge.functions.dates import local_day
from cellgauge.functions.facts import is_qualifying_box
from cellgauge.operators.skew import salted_lookup
from cellgauge.runtime import broadcast_keys, collect_small, prefilter_by_keys
from cellgauge.sources.schemas import DATE, TIMESTAMP_NTZ, INT, LONG, TEXT, build_schema
from cellgauge.sources.stored import MAX_WRITES, StoredTable
from cellgauge.streaming.job import StreamingJob, needs_batch

FOLLOW_UP_DAYS = 14

_REDEMPTION_SCHEMA = build_schema(
    user_id=LONG, offer_campaign_name=TEXT, offer_redeemed_at=TIMESTAMP_NTZ
)
MATCH_SCHEMA = build_schema(
    _REDEMPTION_SCHEMA, delivery_date=DATE, days_to_delivery=INT
)
# Holds both event types: redemptions, and deliveries (where the offer columns are null).
ARRIVAL_SCHEMA = build_schema(_REDEMPTION_SCHEMA, day=DATE, month=DATE, batch_no=LONG)


class RedemptionOrders(StreamingJob):
    """Joins redemptions to deliveries in the following two weeks and writes each pair to `matches` exactly once.

    Either stream can be arbitrarily late, so a stream-stream join could never evict its state. Instead, both
    sides are stored in a table partitioned by month, and each micro-batch reads only the relevant partitions.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.arrivals = StoredTable(
            spark, f"{folder}/arrivals", ARRIVAL_SCHEMA, "month", MAX_WRITES
        )
        self.matches = StoredTable(spark, f"{folder}/matches", MATCH_SCHEMA)

    def prepare(self, offers_df: DataFrame, boxes_df: DataFrame) -> DataFrame:
        user_offers_df = offers_df.selectExpr(
            "internal_user_id AS user_id", "offer_campaign_name", "offer_redeemed_at"
        )
        redemptions_df = user_offers_df.dropna().withColumn(
            "day", local_day("offer_redeemed_at")
        )
        deliveries_df = boxes_df.filter(is_qualifying_box()).selectExpr(
            "internal_user_id AS user_id", "delivery_date AS day"
        )
        return redemptions_df.unionByName(deliveries_df, allowMissingColumns=True)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if needs_batch(self.arrivals, batch_id):
            metadata_columns = {
                "month": trunc("day", "month"),
                "batch_no": lit(batch_id),
            }
            self.arrivals.append(
                batch_df.distinct().withColumns(metadata_columns), batch_id
            )
        if needs_batch(self.matches, batch_id):
            self.matches.append(self._completed_by(batch_df, batch_id), batch_id)

    def _completed_by(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the matches whose later-arriving event was first seen in this batch."""
        months_expr = f"transform(sequence(-{FOLLOW_UP_DAYS}, {FOLLOW_UP_DAYS}), n -> STRING(trunc(day + n, 'month')))"
        months_df = (
            batch_df.select("day")
            .distinct()
            .selectExpr(f"explode({months_expr}) AS month")
            .distinct()
        )
        months = [row.month for row in collect_small(months_df, "months")]
        events_df = (
            prefilter_by_keys(
                self.arrivals.read(months),
                "user_id",
                broadcast_keys(batch_df.select("user_id")),
            )
            .groupBy(*_REDEMPTION_SCHEMA.names, "day")
            .agg(F.min("batch_no").alias("first_batch"))
        )
        delivery_events_df = events_df.filter("offer_redeemed_at IS NULL")
        deliveries_df = delivery_events_df.selectExpr(
            "user_id", "day AS delivery_date", "first_batch AS delivery_batch"
        )
        return (
            salted_lookup(
                events_df.filter("offer_redeemed_at IS NOT NULL"),
                deliveries_df,
                ["user_id"],
            )
            .withColumn("days_to_delivery", datediff("delivery_date", "day"))
            .filter(col("days_to_delivery").between(0, FOLLOW_UP_DAYS))
            .filter(greatest("first_batch", "delivery_batch") == batch_id)
        )
