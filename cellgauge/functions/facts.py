"""Fact table codes and business rules for subscription states, qualifying boxes and plan changes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    expr,
    from_json,
    get,
    lit,
    transform,
    when,
    xxhash64,
)

# Values of status_changes.change_type.
ACTIVATION = 0
REACTIVATION = 1
CANCELATION = 2
ACTIVE_CODES = (0, 1, 4)

# Values of track_events.platform and track_events.event.
WEB = "web"
APP_PLATFORMS = ("ios", "android")
PLAN_CHANGED = "Subscription Plan Changed"
CHECKOUT_STARTED = "Checkout Started"

# JSON keys of a plan-change event.
PLAN_KEYS = (
    "old_plan_dinners",
    "old_plan_servings",
    "new_plan_dinners",
    "new_plan_servings",
)


def is_live_box() -> Column:
    """Match boxes that were not canceled. Boxes with a null status do not match."""
    return expr("status <> 'canceled'")


def is_qualifying_box() -> Column:
    """Match boxes that count as orders: not canceled, on a normal schedule, with a user and a delivery date."""
    has_required_fields = expr(
        "internal_user_id IS NOT NULL AND delivery_date IS NOT NULL"
    )
    return (
        is_live_box() & expr("delivery_schedule_type = 'normal'") & has_required_fields
    )


def status_change_time(*codes: int) -> Column:
    """Return `created_at` if the status change's type is one of `codes`, otherwise null."""
    return when(col("change_type").isin(*codes), col("created_at"))


def is_active_after_changes() -> Column:
    """Return an aggregate that is true if the latest status change is active. Timestamp ties resolve to active."""
    return F.max("created_at").eqNullSafe(F.max(status_change_time(*ACTIVE_CODES)))


def parse_plan_properties(properties: Column | str) -> Column:
    """Parse `PLAN_KEYS` into a struct of strings, or return null if the input is not exactly one JSON object.

    Parsing as strings treats quoted and unquoted numbers alike. `from_json` ignores trailing content, so the
    input is wrapped in an array whose second element must be a sentinel that the input cannot contain.
    """
    schema = f"array<struct<{', '.join(f'{key}: string' for key in PLAN_KEYS)}>>"
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    sentinel = xxhash64(properties).cast("string")
    json_array = concat(
        lit("["), properties, lit(f', {{"{PLAN_KEYS[0]}": "'), sentinel, lit('"}]')
    )

    def extract_if_valid(elements: Column) -> Column:
        return when(get(elements, 1)[PLAN_KEYS[0]] == sentinel, get(elements, 0))

    return transform(
        array(from_json(json_array, schema, strict_options)), extract_if_valid
    )[0]


def parse_strict_int(text: Column) -> Column:
    """Parse a string that contains only a 32-bit integer, returning null for anything else."""
    return when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("int"))


def plan_size_delta() -> Column:
    """Return the change in weekly plan size (dinners times servings) from the old plan to the new one."""
    return expr(
        "BIGINT(new_plan_dinners) * new_plan_servings - BIGINT(old_plan_dinners) * old_plan_servings"
    )


def invalid_client_time_reason() -> Column:
    """Return the reason an event's client timestamp is invalid, or null if it is valid."""
    return expr(
        """CASE WHEN client_timestamp IS NULL THEN 'no_client_time'
                WHEN client_timestamp > received_at + INTERVAL 1 HOUR THEN 'clock_ahead'
                WHEN client_timestamp < received_at - INTERVAL 720 HOURS THEN 'clock_behind' END"""
    )
