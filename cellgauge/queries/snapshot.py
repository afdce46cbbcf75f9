"""Helpers for loading a warehouse snapshot."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cellgauge.operators.campaigns import Campaigns
from cellgauge.sources.warehouse import Warehouse

# Default as-of date, which queries treat as the current date.
AS_OF = date(2024, 6, 30)


class Snapshot(NamedTuple):
    """The three inputs to most analyses, in positional argument order."""

    audiences: DataFrame
    campaigns: Campaigns
    warehouse: Warehouse


def open_snapshot(spark: SparkSession, folder: str, as_of: date = AS_OF) -> Snapshot:
    warehouse = Warehouse.from_parquet(spark, folder)
    return Snapshot(
        warehouse["audiences"], open_campaigns(spark, folder, as_of), warehouse
    )


def open_campaigns(spark: SparkSession, folder: str, as_of: date = AS_OF) -> Campaigns:
    return Campaigns.from_templates(
        open_table(spark, folder, "campaign_templates"), as_of
    )


def open_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return Warehouse.from_parquet(spark, folder)[name]
