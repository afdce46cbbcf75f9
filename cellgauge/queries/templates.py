"""Campaign settings derived from templates, and validation of templates and source tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cellgauge.functions.dates import format_date_range
from cellgauge.operators import validation
from cellgauge.operators.campaigns import expand_periods, read_calendar, read_settings
from cellgauge.queries.snapshot import AS_OF, open_table
from cellgauge.sources.warehouse import Warehouse


def audit_source_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate rows and rows with no matching user per fact table. Raises on a schema mismatch."""
    return validation.audit_tables(Warehouse.from_parquet(spark, folder))


def validate_templates(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the validation errors in each campaign's template."""
    return validation.find_template_violations(_read_templates(spark, folder), as_of)


def campaign_periods(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each campaign's cumulative measurement periods."""
    periods_df = expand_periods(read_calendar(_read_templates(spark, folder), as_of))
    date_range_col = format_date_range("start_date", "end_date").alias("date_range")
    return periods_df.select(
        "campaign", "period_name", "start_date", "end_date", "is_open", date_range_col
    )


def campaign_kpi_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the KPIs in each campaign's report, numbered from 1 in display order."""
    kpis_df = read_settings(_read_templates(spark, folder)).selectExpr(
        "campaign", "posexplode(kpis) AS (position, kpi)"
    )
    return kpis_df.selectExpr("campaign", "position + 1 AS kpi_no", "kpi")


def _read_templates(spark: SparkSession, folder: str) -> DataFrame:
    return open_table(spark, folder, "campaign_templates")
