"""Campaign definitions parsed from templates: cells, periods, KPIs and responder rules."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cellgauge.functions.dates import DateBounds, business_today, parse_template_date
from cellgauge.operators import settings
from cellgauge.operators.settings import PROMO_PERIOD
from cellgauge.runtime import (
    broadcast_bounded,
    broadcast_if_small,
    collect_small,
    is_local_relation,
)
from cellgauge.sources.schemas import LABEL_COLUMNS


@dataclass(frozen=True)
class CampaignSpec:
    """Per-campaign configuration that a job needs before reading any fact tables."""

    campaign: str
    title: str | None
    audience_name: str | None
    responder_action: str | None
    # The responder action parsed as (metric, comparison, threshold); None if it is invalid.
    rule: Row | None
    kpis: list[str]
    periods: list[Row]

    @property
    def is_open(self) -> bool:
        return any(period.is_open for period in self.periods)

    @property
    def problem(self) -> str | None:
        """The validation error that prevents reporting on this campaign, or None if it is valid."""
        if not self.periods:
            return (
                "the start date or the promo period's end date is missing or unreadable"
            )
        if self.rule is None:
            return f"the responder action {self.responder_action!r} is not valid"
        return None


def filter_by_campaigns(df: DataFrame, campaign_names: Collection[str]) -> DataFrame:
    return df.filter(col("campaign").isin(sorted(campaign_names)))


def read_cells(templates: DataFrame) -> DataFrame:
    """Deduplicate templates to one row per campaign and target, keeping the labels of the first row.

    `route` is the campaign's redemption attribution method: `offer` if any of its cells has an offer
    campaign, else `discount` if any has a discount, else `none`.
    """
    row_number = F.row_number().over(
        Window.partitionBy("campaign", "target_name").orderBy("row_no")
    )
    target_rows = templates.filter("target_name IS NOT NULL").repartition("campaign")
    return (
        target_rows.withColumn("position", row_number)
        .filter("position = 1")
        .selectExpr(
            "campaign",
            *LABEL_COLUMNS,
            """CASE WHEN count(offer_campaign_name) OVER (PARTITION BY campaign) > 0 THEN 'offer'
                    WHEN count(discount_name) OVER (PARTITION BY campaign) > 0 THEN 'discount'
                    ELSE 'none' END AS route""",
        )
    )


def read_calendar(
    templates: DataFrame, as_of: date, period_names: Sequence[str] = ()
) -> DataFrame:
    """Return `(campaign, start_date, periods, last_end_date)` for each campaign with a start date and a promo period."""
    period_ends = settings.period_ends(
        templates.columns,
        period_names or settings.period_names(templates.columns),
        as_of,
    )
    return (
        templates.filter("row_no = 1")
        .select(
            "campaign",
            parse_template_date("start_date").alias("start_date"),
            period_ends.alias("periods"),
        )
        .filter(
            f"start_date IS NOT NULL AND array_contains(periods.period_name, '{PROMO_PERIOD}')"
        )
        .selectExpr("*", "array_max(periods.end_date) AS last_end_date")
    )


def expand_periods(calendar: DataFrame) -> DataFrame:
    """Explode to one row per campaign and period. Periods share the campaign's start date, so they are cumulative."""
    return calendar.selectExpr(
        "campaign", "start_date", "last_end_date", "inline(periods)"
    )


def read_settings(templates: DataFrame) -> DataFrame:
    """Return one row per campaign with its title, audience name, responder `rule` and `kpis`."""
    return templates.filter("row_no = 1").select(
        "campaign",
        settings.title().alias("title"),
        settings.audience_name().alias("audience_name"),
        "responder_action",
        settings.parse_responder_rule().alias("rule"),
        settings.parse_selected_kpis().alias("kpis"),
    )


@dataclass(frozen=True, eq=False)
class Campaigns:
    """Campaign templates evaluated at an `as_of` date, which is the end date of open-ended periods.

    Templates are entered by hand and do not grow with the customer base. Each derived DataFrame is computed
    lazily, cached, and broadcast after a size check, so joining it to an audience never shuffles the
    audience by campaign.
    """

    templates: DataFrame
    as_of: date
    first_weekday: str = "SUN"
    # Set on subsets only: the parent instance, whose DataFrames are reused, and the selected campaign names.
    _subset_of: tuple[Campaigns, frozenset[str]] | None = None

    @classmethod
    def from_templates(
        cls, templates: DataFrame, as_of: date | None = None, first_weekday: str = "SUN"
    ) -> Campaigns:
        return cls(
            broadcast_if_small(templates), as_of or business_today(), first_weekday
        )

    def only(self, campaign_names: Collection[str]) -> Campaigns:
        return replace(
            self,
            templates=filter_by_campaigns(self.templates, campaign_names),
            _subset_of=(self, frozenset(campaign_names)),
        )

    @cached_property
    def cells(self) -> DataFrame:
        return self._frame("cells", read_cells)

    @cached_property
    def calendar(self) -> DataFrame:
        return self._frame(
            "calendar",
            partial(read_calendar, period_names=self.period_names, as_of=self.as_of),
        )

    @cached_property
    def settings(self) -> DataFrame:
        return self._frame("settings", read_settings)

    @cached_property
    def specs(self) -> dict[str, CampaignSpec]:
        periods_by_campaign = {row.campaign: row.periods for row in self._calendar_rows}
        return {
            row.campaign: CampaignSpec(
                **row.asDict(), periods=periods_by_campaign.get(row.campaign, [])
            )
            for row in collect_small(self.settings, "campaigns")
        }

    @cached_property
    def period_names(self) -> list[str]:
        if self._subset_of is not None:
            return self._subset_of[0].period_names
        names = settings.period_names(self.templates.columns)
        if "period_ends" not in self.templates.columns:
            return names
        name_rows = collect_small(
            self.templates.filter("row_no = 1").select("period_ends.name"), "campaigns"
        )
        return names + sorted(
            {name for row in name_rows for name in row.name or ()} - set(names)
        )

    def periods(self, period_name: str | None = None) -> DataFrame:
        periods = expand_periods(self.calendar)
        return (
            periods.filter(col("period_name") == period_name)
            if period_name
            else periods
        )

    def span(self, period_name: str | None = None) -> DateBounds:
        """Return the date range covered by all periods, or only by those named `period_name`."""
        periods = [
            period
            for row in self._calendar_rows
            for period in row.periods
            if period_name in (None, period.period_name)
        ]
        dates = [row.start_date for row in self._calendar_rows] + [
            period.end_date for period in periods
        ]
        return (
            DateBounds(min(dates), max(dates))
            if dates
            else DateBounds(self.as_of, self.as_of)
        )

    @cached_property
    def _calendar_rows(self) -> list[Row]:
        if self._subset_of is None:
            return collect_small(self.calendar, "campaigns")
        parent, campaign_names = self._subset_of
        return [row for row in parent._calendar_rows if row.campaign in campaign_names]

    def _frame(
        self, attr_name: str, reader: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        if self._subset_of is None:
            # Each derived DataFrame has at most one row per template row, so the templates bound its size.
            return (
                broadcast_bounded
                if is_local_relation(self.templates)
                else broadcast_if_small
            )(reader(self.templates))
        parent, campaign_names = self._subset_of
        return filter_by_campaigns(getattr(parent, attr_name), campaign_names)
