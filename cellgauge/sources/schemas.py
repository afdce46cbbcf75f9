"""Schemas for the campaign template, the stored audience and the warehouse tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
LONG = LongType()
INT = IntegerType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
PRICE = DecimalType(18, 2)
MONEY = DecimalType(28, 2)

# Campaign-level template columns. Only the values in the first row are used.
SETTING_COLUMNS = (
    "campaign_name",
    "campaign_short_name",
    "responder_action",
    "start_date",
    "promo_period_end_date",
    "post_promo_period_end_date",
    "long_term_end_date",
)

# Any template column with this suffix defines a period, not just the three above.
END_DATE_SUFFIX = "_end_date"

# Template columns that describe one test or control cell.
LABEL_COLUMNS = (
    "test_group",
    "segment_group",
    "offer_group",
    "target_name",
    "creative_template_name",
    "population_name",
    "offer_campaign_name",
    "discount_name",
    "message_offer",
)
OTHER_LABEL_COLUMNS = tuple(label for label in LABEL_COLUMNS if label != "target_name")

# Template columns that enable KPIs in the report, in template order.
KPI_SWITCHES = (
    "cancelations",
    "cancelation_rate",
    "new_activations",
    "activation_rate",
    "reactivations",
    "reactivation_rate",
    "total_boxes_ordered",
    "avg_boxes_ordered",
    "gov",
    "aov",
    "desserts_ordered",
    "dessert_take_rate",
    "ordered_nth_box",
    "redeemed_offer_discount",
    "pct_redeemed",
    "total_active_at_end",
    "pct_active_at_end",
    "total_upgrades",
    "total_downgrades",
    "ordered_ds",
    "gift_cards_purchased",
    "total_ordered_week_4",
    "pct_ordered_week_4",
    "avg_num_boxes_first_4_weeks",
    "total_using_the_app",
    "num_referrals_sent",
)

# Identifier columns a send list can use, from most to least reliable.
IDENTIFIER_TYPES = {
    "user_id": LONG,
    "prospect_id": LONG,
    "external_id": TEXT,
    "email": TEXT,
}


def build_schema(
    base: Iterable[StructField] = (), /, **columns: DataType
) -> StructType:
    """Build a schema from the fields of `base`, if any, followed by the given columns."""
    return StructType(
        [*base, *(StructField(name, data_type) for name, data_type in columns.items())]
    )


TEMPLATE_SCHEMA = build_schema(
    campaign=TEXT,
    row_no=INT,
    **dict.fromkeys(SETTING_COLUMNS + LABEL_COLUMNS + KPI_SWITCHES, TEXT),
)

# Templates read from folders also list all of their `<name>_end_date` columns, in the original order.
STORED_TEMPLATE_SCHEMA = build_schema(
    TEMPLATE_SCHEMA, period_ends=ArrayType(build_schema(name=TEXT, end=TEXT))
)

STORED_AUDIENCE_SCHEMA = build_schema(
    campaign=TEXT,
    audience_name=TEXT,
    **dict.fromkeys(LABEL_COLUMNS, TEXT),
    **IDENTIFIER_TYPES,
    matched_on=TEXT,
)

TABLE_SCHEMAS = {
    "campaign_templates": TEMPLATE_SCHEMA,
    "audiences": build_schema(campaign=TEXT, target_name=TEXT, **IDENTIFIER_TYPES),
    "campaign_files": build_schema(
        path=TEXT, modified_at=TIMESTAMP_NTZ, content=BinaryType()
    ),
    "users": build_schema(
        internal_user_id=LONG,
        external_id=TEXT,
        internal_marketing_prospect_id=LONG,
        email=TEXT,
    ),
    "status_changes": build_schema(
        user_id=LONG, created_at=TIMESTAMP_NTZ, change_type=INT, loaded_at=TIMESTAMP_NTZ
    ),
    "boxes": build_schema(
        internal_user_id=LONG,
        delivery_date=DATE,
        delivery_schedule_name=TEXT,
        delivery_schedule_type=TEXT,
        status=TEXT,
        nth_delivery=INT,
        gov=PRICE,
        dessert_plates=INT,
        loaded_at=TIMESTAMP_NTZ,
    ),
    "track_events": build_schema(
        message_id=LONG,
        platform=TEXT,
        user_id=LONG,
        external_user_id=TEXT,
        event=TEXT,
        client_timestamp=TIMESTAMP_NTZ,
        received_at=TIMESTAMP_NTZ,
        properties=TEXT,
    ),
    "gift_card_orders": build_schema(
        sender_internal_user_id=LONG, gift_card_order_placed_at=TIMESTAMP_NTZ
    ),
    "referral_invites": build_schema(
        referrer_internal_user_id=LONG, sent_to_email=TEXT, sent_at=TIMESTAMP_NTZ
    ),
    "offers": build_schema(
        internal_user_id=LONG,
        offer_campaign_name=TEXT,
        discount_name=TEXT,
        offer_redeemed_at=TIMESTAMP_NTZ,
    ),
    "user_discounts": build_schema(id=LONG, discount_name=TEXT, user_id=LONG),
    "discount_redemptions": build_schema(
        internal_user_id=LONG, discount_or_promo_id=LONG
    ),
}

# Each fact table's foreign key to users.internal_user_id.
USER_ID_COLUMNS = {
    "status_changes": "user_id",
    "boxes": "internal_user_id",
    "track_events": "user_id",
    "gift_card_orders": "sender_internal_user_id",
    "referral_invites": "referrer_internal_user_id",
    "offers": "internal_user_id",
    "user_discounts": "user_id",
    "discount_redemptions": "internal_user_id",
}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match `schema` exactly. Missing columns are filled with nulls."""
    existing_columns = set(df.columns)
    columns = []
    for field in schema:
        quoted_name = f"`{field.name.replace('`', '``')}`"
        source_expr = quoted_name if field.name in existing_columns else "NULL"
        columns.append(
            f"CAST({source_expr} AS {field.dataType.simpleString()}) AS {quoted_name}"
        )
    return df.selectExpr(*columns)
