"""Column expressions that parse the manually entered settings in a template's first row into typed values.

Template text is only matched against patterns and is never interpolated into SQL.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    expr,
    lit,
    regexp_extract,
    struct,
    transform,
    trim,
    when,
)

from cellgauge.functions.dates import OPEN_END_MARKER, parse_template_date
from cellgauge.operators.kpis import FLAG_METRICS, NUMERIC_METRICS
from cellgauge.sources.schemas import END_DATE_SUFFIX, KPI_SWITCHES

PROMO_PERIOD = "promo_period"
COMPARISON_OPERATORS = (">=", "<=", "<>", ">", "<", "=")
# Matches a positive integer; the capture group excludes leading zeros.
POSITIVE_INT_PATTERN = "0*([1-9][0-9]*)"

_BOOLEAN_SWITCHES = tuple(
    name for name in KPI_SWITCHES if name not in ("ordered_nth_box", "ordered_ds")
)
_COMPARISON_PATTERN = rf"^({'|'.join(NUMERIC_METRICS)}) *({'|'.join(COMPARISON_OPERATORS)}) *([0-9]+(?:\.[0-9]+)?)\z"
_NTH_BOX_PATTERN = rf"^ordered_{POSITIVE_INT_PATTERN}(?:st|nd|rd|th)_box\z"
_SCHEDULE_PATTERN = rf"^ordered_ds_{POSITIVE_INT_PATTERN}\z"


def title() -> Column:
    """Return the trimmed campaign name used in file names, or null if blank."""
    return expr("nullif(trim(campaign_name), '')")


def audience_name() -> Column:
    """Return the trimmed, lowercased campaign short name, or null if blank."""
    return expr("nullif(lower(trim(campaign_short_name)), '')")


def period_names(template_columns: Sequence[str]) -> list[str]:
    """Return the period names defined by the template's `<period>_end_date` columns."""
    return [
        column.removesuffix(END_DATE_SUFFIX)
        for column in template_columns
        if column.endswith(END_DATE_SUFFIX)
    ]


def period_ends(
    template_columns: Sequence[str], all_period_names: Sequence[str], as_of: date
) -> Column:
    """Return an array of `(period_no, period_name, end_date, is_open, place)` for periods with a valid end date.

    `period_no` is the 1-based index into `all_period_names`, which is shared by all campaigns. `place` is the
    period's position in its own template.
    """
    template_periods = period_names(template_columns)
    raw_periods = array(
        *(
            struct(lit(name).alias("name"), col(name + END_DATE_SUFFIX).alias("end"))
            for name in template_periods
        )
    )
    if "period_ends" in template_columns:
        raw_periods = coalesce("period_ends", raw_periods)

    def parse_period(period: Column, position: Column) -> Column:
        return struct(
            array_position(lit(list(all_period_names)), period["name"])
            .cast("int")
            .alias("period_no"),
            period["name"].alias("period_name"),
            parse_template_date(period["end"], as_of).alias("end_date"),
            (trim(period["end"]) == OPEN_END_MARKER).alias("is_open"),
            position.alias("place"),
        )

    return F.filter(
        transform(raw_periods, parse_period),
        lambda period: period["end_date"].isNotNull(),
    )


def parse_selected_kpis() -> Column:
    """Return the report's KPI names in order: enabled switches, nth-box milestones, then the schedule milestone."""
    enabled_kpis_sql = ", ".join(
        f"IF(lower(trim({name})) IN ('true', '1'), '{name}', NULL)"
        for name in _BOOLEAN_SWITCHES
    )
    box_kpis = transform(
        expr("split(coalesce(ordered_nth_box, ''), ',')"),
        lambda n: _nth_box_name(_extract_number(n)),
    )
    schedule_kpis = array(_schedule_name(_extract_number(col("ordered_ds"))))
    return array_distinct(
        array_compact(
            concat(expr(f"array({enabled_kpis_sql})"), box_kpis, schedule_kpis)
        )
    )


def parse_responder_rule() -> Column:
    """Parse the responder action into a `(metric, comparison, threshold)` struct, or null if it is invalid.

    Boolean metrics are compared as 1 when true. A null metric means that every member is a responder.
    """
    action = expr("lower(trim(responder_action))")

    def build_rule(metric: Column, comparison: Column, threshold: Column) -> Column:
        return struct(
            metric.alias("metric"),
            comparison.alias("comparison"),
            threshold.alias("threshold"),
        )

    equals_one = (lit("="), lit(1.0))
    metric, comparison, threshold = (
        regexp_extract(action, _COMPARISON_PATTERN, group) for group in (1, 2, 3)
    )
    return (
        when(action.isin("true", "1"), build_rule(expr("STRING(NULL)"), *equals_one))
        .when(
            action.rlike(rf"^({'|'.join(FLAG_METRICS)})\z"),
            build_rule(action, *equals_one),
        )
        .when(
            action.rlike(_NTH_BOX_PATTERN),
            build_rule(
                _nth_box_name(regexp_extract(action, _NTH_BOX_PATTERN, 1)), *equals_one
            ),
        )
        .when(
            action.rlike(_SCHEDULE_PATTERN),
            build_rule(
                _schedule_name(regexp_extract(action, _SCHEDULE_PATTERN, 1)),
                *equals_one,
            ),
        )
        .when(
            action.rlike(_COMPARISON_PATTERN),
            build_rule(metric, comparison, threshold.try_cast("double")),
        )
    )


def _extract_number(text: Column) -> Column:
    digits = regexp_extract(text, rf"^ *{POSITIVE_INT_PATTERN} *\z", 1)
    return when(digits != "", digits)


def _nth_box_name(number: Column) -> Column:
    suffix = (
        when(number == "1", "st")
        .when(number == "2", "nd")
        .when(number == "3", "rd")
        .otherwise("th")
    )
    return concat(lit("ordered_"), number, suffix, lit("_box"))


def _schedule_name(number: Column) -> Column:
    return concat(lit("ordered_ds_"), number)
