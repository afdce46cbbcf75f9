"""Date, week and timestamp helpers.

Timestamps are `timestamp_ntz` values in UTC. Nothing in this module depends on the session time zone.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    date_add,
    date_format,
    date_sub,
    datediff,
    expr,
    next_day,
    regexp_replace,
    trim,
    when,
)

BUSINESS_TIMEZONE = "America/New_York"
# Placeholder that templates use as the end date of an open-ended period.
OPEN_END_MARKER = "current_date"

_UNIX_EPOCH_OFFSET_SECONDS = (date(1970, 1, 1) - date.min).days * 86_400
_TEMPLATE_DATE_PATTERN = (
    r"^((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4})\z"
)


def business_today() -> date:
    return datetime.now(ZoneInfo(BUSINESS_TIMEZONE)).date()


def day_literal(day: date) -> Column:
    return expr(f"DATE'{day.isoformat()}'")


def utc_timestamp_literal(timestamp: datetime) -> Column:
    """Convert a naive UTC `datetime` to a literal column. `F.lit` would shift it by the system time zone."""
    return expr(f"TIMESTAMP_NTZ'{timestamp.isoformat()}'")


def local_day(timestamp_expr: str, timezone: str = BUSINESS_TIMEZONE) -> Column:
    """Convert a UTC timestamp, given as a column name or SQL expression, to its date in `timezone`.

    This is several times faster than `convert_timezone`, which looks up both time zones for every row.
    """
    local_timestamp = f"from_utc_timestamp(timestamp_seconds({_seconds_since_year_1(timestamp_expr)} - {_UNIX_EPOCH_OFFSET_SECONDS}), '{timezone}')"
    return expr(
        f"date_from_unix_date(INT(floor(unix_seconds({local_timestamp}) / 86400)))"
    )


def to_time_bucket(timestamp_col: str, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp. Indices increase with time."""
    return expr(f"{_seconds_since_year_1(timestamp_col)} DIV {bucket_seconds}")


def parse_template_date(text: Column | str, as_of: date | None = None) -> Column:
    """Parse a date formatted as `2024-01-08` or `1/8/2024`, returning null for anything else.

    If `as_of` is given, `OPEN_END_MARKER` is also accepted and resolves to that date.
    """
    trimmed = trim(text)
    normalized = regexp_replace(trimmed, "^([0-9]+)/([0-9]+)/([0-9]+)", "$3-$1-$2")
    parsed_date = when(
        trimmed.rlike(_TEMPLATE_DATE_PATTERN), normalized.try_cast("date")
    )
    return (
        parsed_date
        if as_of is None
        else parsed_date.when(trimmed == OPEN_END_MARKER, day_literal(as_of))
    )


def week_start(day: Column | str, first_weekday: str = "SUN") -> Column:
    """Return the first day of the calendar week containing `day`."""
    return date_sub(next_day(day, first_weekday), 7)


def week_offset(
    start: Column | str, end: Column | str, first_weekday: str = "SUN"
) -> Column:
    """Count the week boundaries between two dates. By default, a Saturday and the next day differ by one."""
    return (
        datediff(week_start(end, first_weekday), week_start(start, first_weekday)) / 7
    ).cast("int")


def format_date_range(start: Column | str, end: Column | str) -> Column:
    """Format a date range for reports, e.g. `01/08 - 01/14`."""
    return concat_ws(" - ", date_format(start, "MM/dd"), date_format(end, "MM/dd"))


def _seconds_since_year_1(timestamp_expr: str) -> str:
    return f"BIGINT({timestamp_expr} - TIMESTAMP_NTZ'0001-01-01 00:00:00')"


@dataclass(frozen=True)
class DateBounds:
    """The inclusive date range of the fact rows that a job needs.

    Its predicates compare a raw column with literals, so they are pushed down and run before any conversion.
    """

    first: date = date.min
    last: date = date.max

    def __or__(self, other: DateBounds) -> DateBounds:
        """Return the smallest range that covers both ranges."""
        return DateBounds(min(self.first, other.first), max(self.last, other.last))

    def looking_back(self, days: float) -> DateBounds:
        """Return the range with its start moved back by `days`. An infinite lookback covers all history."""
        return DateBounds(
            date.fromordinal(max(1, self.first.toordinal() - days)), self.last
        )

    def holds(self, day: str) -> Column:
        return col(day).between(day_literal(self.first), day_literal(self.last))

    def may_hold(self, timestamp_col: str) -> Column:
        """Return a coarse filter that matches every UTC timestamp that could be in the range in any time zone."""
        return col(timestamp_col).between(
            date_sub(day_literal(self.first), 1).cast("timestamp_ntz"),
            date_add(day_literal(self.last), 2).cast("timestamp_ntz"),
        )
