"""Store per-user order metrics and restate them incrementally for late-arriving boxes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from cellgauge.errors import SourceError
from cellgauge.functions.dates import utc_timestamp_literal
from cellgauge.operators.audience import get_campaign_users
from cellgauge.operators.campaigns import Campaigns
from cellgauge.operators.metrics import measure_members
from cellgauge.runtime import by_user, materialize
from cellgauge.sources.schemas import LONG, MONEY, TEXT, build_schema
from cellgauge.sources.stored import KeyedTable
from cellgauge.sources.warehouse import Warehouse

KEY_COLUMNS = ["user_id", "campaign", "period_name"]
# Maps each stored metric to the suffix of its `old_*` and `new_*` columns in the restatement output.
RESTATED_METRICS = {
    "total_boxes_ordered": "boxes",
    "gov": "gov",
    "desserts_ordered": "desserts",
}
ORDER_METRICS_SCHEMA = build_schema(
    campaign=TEXT,
    user_id=LONG,
    period_name=TEXT,
    total_boxes_ordered=LONG,
    gov=MONEY,
    desserts_ordered=LONG,
)


def open_order_metrics_store(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, ORDER_METRICS_SCHEMA, KEY_COLUMNS)


def store_order_metrics(
    store: KeyedTable,
    campaigns: Campaigns,
    warehouse: Warehouse,
    loaded_before: datetime | None = None,
) -> None:
    """Run a full refresh of the store. Rerun whenever audiences, templates or the as-of date change."""
    boxes, watermark = _read_loaded_boxes(warehouse, loaded_before)
    members = get_campaign_users(warehouse["audiences"], campaigns)
    store.replace(
        _measure(members, campaigns, warehouse.replacing(boxes=boxes)),
        watermark.isoformat(),
    )


def restate_order_metrics(
    store: KeyedTable,
    campaigns: Campaigns,
    warehouse: Warehouse,
    loaded_before: datetime | None = None,
) -> DataFrame:
    """Upsert metrics affected by boxes loaded since the last run, and return the changed rows' old and new values.

    A late box can supersede one that was already counted, so affected users are fully recomputed; other users
    are skipped. The watermark is committed atomically with the rows, so reruns and retries are idempotent.
    If a load may be in progress, set `loaded_before` to a time up to which the boxes are known to be complete.
    """
    if not store.version().number:
        raise SourceError("the order metrics have not been stored yet")
    previous_watermark = datetime.fromisoformat(store.version().progress)
    boxes, watermark = _read_loaded_boxes(warehouse, loaded_before)
    late_boxes = boxes.filter(
        col("loaded_at") > utc_timestamp_literal(previous_watermark)
    )
    affected_users = materialize(
        late_boxes.selectExpr("internal_user_id AS user_id").distinct(), "late-buyers"
    )
    members = by_user(get_campaign_users(warehouse["audiences"], campaigns)).join(
        affected_users, "user_id", "left_semi"
    )
    new_metrics = _measure(
        members, campaigns, warehouse.replacing(boxes=boxes).focused_on(affected_users)
    )
    old_metrics = (
        store.read()
        .join(affected_users, "user_id", "left_semi")
        .select(*KEY_COLUMNS, struct(*RESTATED_METRICS).alias("old"))
    )
    changed_rows = materialize(
        new_metrics.join(old_metrics, KEY_COLUMNS, "left").filter(
            ~struct(*RESTATED_METRICS).eqNullSafe(col("old"))
        ),
        "restated",
    )
    store.upsert(changed_rows, max(previous_watermark, watermark).isoformat())
    diff_exprs = []
    for metric, suffix in RESTATED_METRICS.items():
        diff_exprs += [f"old.{metric} AS old_{suffix}", f"{metric} AS new_{suffix}"]
    return changed_rows.selectExpr("campaign", "user_id", "period_name", *diff_exprs)


def _read_loaded_boxes(
    warehouse: Warehouse, loaded_before: datetime | None
) -> tuple[DataFrame, datetime]:
    boxes = warehouse["boxes"]
    if loaded_before:
        boxes = boxes.filter(col("loaded_at") < utc_timestamp_literal(loaded_before))
    watermark = boxes.agg(F.max("loaded_at")).first()[0] or datetime.min
    return boxes.filter(col("loaded_at") <= utc_timestamp_literal(watermark)), watermark


def _measure(
    members: DataFrame, campaigns: Campaigns, warehouse: Warehouse
) -> DataFrame:
    return measure_members(members, campaigns, warehouse, RESTATED_METRICS).select(
        *ORDER_METRICS_SCHEMA.names
    )
