"""Ingestion of delivered templates and send lists, and CSV export of audiences."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from cellgauge.operators.audience import with_cell_labels
from cellgauge.plans.audiences import STAGED_AUDIENCE, stage_audiences
from cellgauge.queries.snapshot import open_snapshot, open_table
from cellgauge.runtime import (
    broadcast_if_small,
    collect_small,
    materialize,
    create_scratch_folder,
)
from cellgauge.sources import send_lists, templates
from cellgauge.sources.csv_datasets import read_datasets

log = logging.getLogger(__name__)


def scan_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Read the template rows of every campaign folder, logging folders that have no readable template."""
    files_df = _read_campaign_files(spark, folder)
    templates_df = materialize(templates.read_templates(files_df), "templates")
    for row in collect_small(
        templates.folders_without_template(files_df, templates_df), "folders"
    ):
        log.error("folder %r has no readable template", row.campaign)
    return templates_df


def match_list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Match each send-list file to a cell by file name prefix."""
    files_df = _read_campaign_files(spark, folder)
    return send_lists.match_lists(
        files_df,
        broadcast_if_small(
            templates.read_templates(files_df).select("campaign", "target_name")
        ),
    )


def read_csv_send_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read recipients from all CSV send lists, regardless of layout and encoding."""
    return send_lists.recipients(
        send_lists.scan_csv_lists(_read_campaign_files(spark, folder)), "path"
    )


def read_xlsx_send_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read recipients from all Excel send lists, logging the paths of corrupt and legacy workbooks."""
    scanned_df = materialize(
        send_lists.scan_workbook_lists(_read_campaign_files(spark, folder)), "lists"
    )
    for row in collect_small(
        scanned_df.filter("NOT readable").select("path").distinct(), "unreadable lists"
    ):
        log.error("list %r cannot be read; save it as .xlsx or .csv", row.path)
    return send_lists.recipients(scanned_df, "path")


def audit_list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Audit each send-list file's format, encoding, identifier columns and usable records."""
    return send_lists.audit_lists(
        send_lists.scan_lists(_read_campaign_files(spark, folder))
    )


def export_audience_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Stage each named campaign's labelled audience as CSV, twice to simulate a rerun, and read the output back."""
    audiences, campaigns, _ = open_snapshot(spark, folder)
    named_specs = [
        spec for spec in campaigns.specs.values() if spec.title and spec.audience_name
    ]
    labelled_df = with_cell_labels(audiences, campaigns)
    staging_dir = create_scratch_folder(spark, "staging")
    stage_audiences(labelled_df, named_specs, staging_dir)
    paths = stage_audiences(labelled_df, named_specs, staging_dir)
    datasets = {
        f"{spec.title}/{spec.audience_name}.csv": paths[spec.campaign]
        for spec in named_specs
    }
    return read_datasets(spark, datasets, STAGED_AUDIENCE)


def _read_campaign_files(spark: SparkSession, folder: str) -> DataFrame:
    return open_table(spark, folder, "campaign_files")
