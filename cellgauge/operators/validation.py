"""Template validation and warehouse data quality checks to run before reporting."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, trim

from cellgauge.functions.dates import parse_template_date
from cellgauge.operators import settings
from cellgauge.operators.identity import get_known_user_ids
from cellgauge.operators.settings import POSITIVE_INT_PATTERN, PROMO_PERIOD
from cellgauge.operators.skew import count_row_occurrences
from cellgauge.runtime import run_in_parallel
from cellgauge.sources.schemas import END_DATE_SUFFIX, USER_ID_COLUMNS
from cellgauge.sources.warehouse import Warehouse


def find_template_violations(templates: DataFrame, as_of: date) -> DataFrame:
    """Return one row per campaign and violated `rule`, with the number of the first offending row."""
    periods = settings.period_names(templates.columns)
    first_rows = templates.filter("row_no = 1").withColumn(
        "short_name", settings.audience_name()
    )
    violations = _find_violations(first_rows, _setting_rules(periods, as_of)).union(
        _find_violations(templates, _cell_rules())
    )
    return violations.groupBy("campaign", "rule").agg(
        F.min("row_no").alias("first_row_no")
    )


def audit_tables(warehouse: Warehouse) -> DataFrame:
    """Count rows, exact duplicates, and rows with a null or unknown user per fact table. Raise on a schema mismatch."""
    warehouse.verify(["users", *USER_ID_COLUMNS])

    def get_row_counts(table: str) -> DataFrame:
        row_counts = count_row_occurrences(warehouse[table])
        return row_counts.selectExpr(
            f"'{table}' AS table_name",
            f"{USER_ID_COLUMNS[table]} AS user_id",
            "count AS copies",
        )

    # Add a zero-count placeholder row per table so that empty tables appear in the result.
    placeholder_rows = warehouse.spark.range(1).select(
        explode(lit(list(USER_ID_COLUMNS))), lit(None), lit(0)
    )
    counts_per_user = (
        reduce(
            DataFrame.union,
            [
                *run_in_parallel(warehouse.spark, get_row_counts, USER_ID_COLUMNS),
                placeholder_rows,
            ],
        )
        .groupBy("table_name", "user_id")
        .agg(
            expr("sum(copies) AS all_rows"),
            expr("count_if(copies > 0) AS distinct_rows"),
        )
    )
    return (
        counts_per_user.join(
            get_known_user_ids(warehouse["users"]).withColumn("known", lit(True)),
            "user_id",
            "left",
        )
        .groupBy("table_name")
        .agg(
            expr("sum(all_rows) AS row_count"),
            expr("sum(all_rows - distinct_rows) AS repeated_rows"),
            expr("sum(IF(user_id IS NULL, all_rows, 0)) AS null_user_rows"),
            expr(
                "sum(IF(user_id IS NOT NULL AND known IS NULL, all_rows, 0)) AS unknown_user_rows"
            ),
            expr("count(user_id) AS distinct_users"),
        )
    )


def _setting_rules(periods: list[str], as_of: date) -> dict[str, Column]:
    short_name = col("short_name")
    start_date = parse_template_date("start_date")
    end_dates = {
        period + END_DATE_SUFFIX: parse_template_date(period + END_DATE_SUFFIX, as_of)
        for period in periods
    }
    parse_failures = [
        (trim(column) != "") & end_date.isNull()
        for column, end_date in end_dates.items()
    ]
    return {
        "bad_short_name": short_name.isNull()
        | ~short_name.rlike(r"^[a-z_][a-z0-9_]*\z"),
        "shared_short_name": count(short_name).over(Window.partitionBy(short_name)) > 1,
        "bad_date": _any_of(
            start_date.isNull(),
            end_dates[PROMO_PERIOD + END_DATE_SUFFIX].isNull(),
            *parse_failures,
        ),
        "end_before_start": _any_of(
            *(end_date < start_date for end_date in end_dates.values())
        ),
        "bad_action": settings.parse_responder_rule().isNull(),
        "bad_nth_box": _is_invalid_switch(
            "ordered_nth_box",
            f"{POSITIVE_INT_PATTERN}(?: *, *{POSITIVE_INT_PATTERN})*+",
        ),
        "bad_schedule": _is_invalid_switch("ordered_ds", POSITIVE_INT_PATTERN),
    }


def _cell_rules() -> dict[str, Column]:
    return {
        "missing_target": expr("target_name IS NULL"),
        "repeated_target": expr(
            "target_name IS NOT NULL AND row_no > min(row_no) OVER (PARTITION BY campaign, target_name)"
        ),
        "bad_test_group": expr(
            "test_group IS NULL OR test_group NOT IN ('Test', 'Control')"
        ),
    }


def _any_of(*conditions: Column) -> Column:
    return reduce(lambda acc, condition: acc | condition, conditions)


def _is_invalid_switch(column: str, pattern: str) -> Column:
    return ~trim(column).rlike(rf"(?i)^(|false|{pattern})\z")


def _find_violations(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    rule_results = df.select(
        "campaign",
        "row_no",
        *(is_violated.alias(rule) for rule, is_violated in rules.items()),
    )
    return rule_results.unpivot(
        ["campaign", "row_no"], list(rules), "rule", "is_broken"
    ).filter("is_broken")
