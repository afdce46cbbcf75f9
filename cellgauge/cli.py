"""CLI for the scheduled jobs: `python -m cellgauge --help`. A command exits with status 1 if any campaign failed."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from cellgauge.errors import CellgaugeError
from cellgauge.operators.campaigns import Campaigns
from cellgauge.plans import batch, portfolio
from cellgauge.plans.audiences import prepare_audiences
from cellgauge.plans.catalog import publish_audiences
from cellgauge.plans.reports import report_campaigns
from cellgauge.runtime import build_session, collect_small
from cellgauge.sources.folders import list_campaign_folders, read_folders
from cellgauge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    spark = build_session()
    if args.catalog:
        warehouse = Warehouse.from_catalog(spark, args.catalog)
    else:
        warehouse = Warehouse.from_parquet(spark, args.tables)
    if args.separate_logs:
        warehouse = warehouse.with_separate_logs()
    if args.discounts_table:
        warehouse = warehouse.with_discounts_table()
    workspace = batch.Workspace(spark, args.workspace, getattr(args, "output", None))
    try:
        return 0 if args.command(args, warehouse, workspace) else 1
    except CellgaugeError as error:
        log.error("%s", error)
        return 1


def _load(
    args: argparse.Namespace, warehouse: Warehouse, workspace: batch.Workspace
) -> bool:
    """Store the audience and template of campaign folders."""
    campaign_names = args.campaigns or list_campaign_folders(warehouse.spark, args.root)
    files = read_folders(warehouse.spark, args.root, campaign_names)
    load_result = prepare_audiences(files, warehouse["users"], campaign_names)
    workspace.keep(load_result)
    for name in load_result.loaded:
        print(f"{name}: loaded")
    _publish(args, workspace, load_result.loaded)
    return not load_result.failures


def _report(
    args: argparse.Namespace, warehouse: Warehouse, workspace: batch.Workspace
) -> bool:
    """Write the KPI report of loaded campaigns."""
    report_run = report_campaigns(
        workspace.added_to(warehouse),
        args.campaigns or None,
        workspace.reports,
        args.as_of,
    )
    for name, path in report_run.paths.items():
        print(f"{name}: {path}")
    return not report_run.skipped


def _run(
    args: argparse.Namespace, warehouse: Warehouse, workspace: batch.Workspace
) -> bool:
    """Load and report in one go, resuming a run of the same day."""
    journal = batch.run_folders(
        args.root, args.campaigns or None, warehouse, workspace, args.as_of
    )
    outcomes = sorted(collect_small(journal, "campaigns"))
    for outcome in outcomes:
        print(f"{outcome.campaign}: {outcome.status} ({outcome.detail})")
    _publish(
        args,
        workspace,
        [outcome.campaign for outcome in outcomes if outcome.audience_rows],
    )
    return all(outcome.status == batch.REPORTED for outcome in outcomes)


def _portfolio(
    args: argparse.Namespace, warehouse: Warehouse, workspace: batch.Workspace
) -> bool:
    """Store the KPI totals of loaded campaigns as one table."""
    return not portfolio.measure_portfolio(
        workspace.added_to(warehouse),
        workspace.kpis,
        args.campaigns or None,
        args.as_of,
    )


def _refresh(
    args: argparse.Namespace, warehouse: Warehouse, workspace: batch.Workspace
) -> bool:
    """Bring the stored KPI totals of running campaigns up to date."""
    for name in portfolio.refresh_open_campaigns(
        workspace.added_to(warehouse), workspace.kpis, args.as_of
    ):
        print(f"{name}: refreshed")
    return True


def _publish(
    args: argparse.Namespace, workspace: batch.Workspace, campaign_names: Sequence[str]
) -> None:
    if args.publish:
        campaigns = Campaigns.from_templates(workspace.templates.read())
        for name, publication in publish_audiences(
            workspace.audiences, campaigns, args.publish, campaign_names
        ).items():
            print(f"{name}: {publication.status} {publication.view or ''}".rstrip())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cellgauge", description="Measure marketing campaigns."
    )
    subparsers = parser.add_subparsers(required=True)
    for handler in (_load, _report, _run, _portfolio, _refresh):
        subparser = subparsers.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        subparser.set_defaults(command=handler)
        source_group = subparser.add_mutually_exclusive_group(required=True)
        source_group.add_argument(
            "--tables", help="folder that holds each warehouse table as <table>.parquet"
        )
        source_group.add_argument(
            "--catalog", help="catalog namespace that holds the warehouse tables"
        )
        subparser.add_argument(
            "--workspace",
            required=True,
            help="folder for audiences, reports and the journal",
        )
        subparser.add_argument(
            "--separate-logs",
            action="store_true",
            help="read web_events, ios_events and android_events",
        )
        subparser.add_argument(
            "--discounts-table",
            action="store_true",
            help="look up the names of granted discounts in discounts",
        )
        if handler in (_load, _run):
            subparser.add_argument(
                "--root",
                required=True,
                help="folder that holds one folder per campaign",
            )
            subparser.add_argument(
                "--publish", help="catalog namespace in which each audience gets a view"
            )
        if handler in (_report, _run):
            subparser.add_argument(
                "--output",
                help="folder for the reports, such as the root of the campaign folders",
            )
        if handler is not _load:
            subparser.add_argument(
                "--as-of",
                type=date.fromisoformat,
                help="day on which open periods end (today)",
            )
        if handler is not _refresh:
            subparser.add_argument(
                "campaigns", nargs="*", help="campaign folder names (all)"
            )
    return parser
