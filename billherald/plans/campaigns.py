"""Campaign definitions. Each campaign provides a candidate query and a payload builder; all other logic is shared."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from billherald.operators.candidates import build_candidate_summary
from billherald.operators.content import fan_out_channels
from billherald.operators.payloads import credit_payloads, expiry_payloads
from billherald.operators.rollup import Audience
from billherald.operators.work import union_work
from billherald.plans.audiences import credit_audience, expiry_audience
from billherald.settings import (
    DEFAULT_DOMAIN,
    PENDING_CREDITS,
    PROMOTION_EXPIRY,
    CampaignSettings,
    MessageSettings,
    Run,
    apply_overrides,
)
from billherald.sources.schemas import CREDIT_LAYOUT, EXPIRY_LAYOUT, CandidateLayout
from billherald.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Campaign:
    """The definition of one type of notification.

    ``candidates`` returns an :class:`Audience`, or a plain DataFrame with one row per account: ``ban``, any
    available ``cg_`` contact fields, and the ``extra_fields``. ``compose`` takes one row per message, with
    the extra fields in ``candidate.extras``, and adds the ``payload`` column.
    """

    settings: CampaignSettings
    candidates: Callable[[Warehouse, Run], Audience | DataFrame]
    compose: Callable[[DataFrame, MessageSettings], DataFrame]
    layout: CandidateLayout | None = None
    extra_fields: tuple[str, ...] = ()

    @property
    def campaign_id(self) -> str:
        return self.settings.campaign_id

    def briefs(self, warehouse: Warehouse, run: Run) -> DataFrame:
        """Return the run's candidates, each as a ``candidate`` summary struct."""
        candidates = self.candidates(warehouse, run)
        if isinstance(candidates, Audience):
            return candidates.materialized().briefs(self.extra_fields)
        columns = {name: col(name) for name in candidates.columns}
        return candidates.select(
            build_candidate_summary(columns, self.extra_fields).alias("candidate")
        )

    def messages(self, items: DataFrame) -> DataFrame:
        """Return one row per item and usable channel, with its ``payload``."""
        return self.compose(fan_out_channels(items), self.settings.message)


def _credit_candidates(warehouse: Warehouse, run: Run) -> Audience:
    return credit_audience(
        warehouse,
        run.activity_date,
        run.activity_date,
        run.billing_system,
        run.collapse_lookups,
    )


def _expiry_candidates(warehouse: Warehouse, run: Run) -> Audience:
    return expiry_audience(
        warehouse,
        run.load_date,
        run.load_date,
        run.billing_system,
        run.collapse_lookups,
    )


CREDIT_CAMPAIGN = Campaign(
    CampaignSettings(
        PENDING_CREDITS,
        campaign_name="Pending Credits",
        active_flag=True,
        message=MessageSettings(
            email_template="credit",
            sms_template="credit",
            subject="Your promotional credit update",
        ),
    ),
    _credit_candidates,
    credit_payloads,
    CREDIT_LAYOUT,
)

EXPIRY_CAMPAIGN = Campaign(
    CampaignSettings(
        PROMOTION_EXPIRY,
        campaign_name="Promotion Expiry",
        active_flag=True,
        suppress=False,
        message=MessageSettings(
            email_template="expiry",
            sms_template="expiry_sms",
            scenario="PromotionExpiry",
            subject="Your promotion is expiring",
        ),
    ),
    _expiry_candidates,
    expiry_payloads,
    EXPIRY_LAYOUT,
)

STANDARD_CAMPAIGNS = (CREDIT_CAMPAIGN, EXPIRY_CAMPAIGN)


def configure_campaigns(
    entries: Iterable[Mapping[str, Any]],
    campaigns: Sequence[Campaign] = STANDARD_CAMPAIGNS,
) -> list[Campaign]:
    """Return the campaigns named in the settings entries, with overrides applied. ``active_flag`` defaults to false."""
    campaigns_by_id = {campaign.campaign_id: campaign for campaign in campaigns}
    configured = []
    for entry in entries:
        if campaign := campaigns_by_id.get(entry["campaign_id"]):
            configured.append(
                replace(
                    campaign,
                    settings=apply_overrides(
                        replace(campaign.settings, active_flag=False), entry
                    ),
                )
            )
        elif entry.get("active_flag"):
            log.warning(
                "Campaign %s is active but has no candidate query", entry["campaign_id"]
            )
    return configured


def active_campaigns(
    campaigns: Iterable[Campaign], domain_name: str = DEFAULT_DOMAIN
) -> list[Campaign]:
    """Return the active campaigns of a domain."""
    return [
        campaign
        for campaign in campaigns
        if campaign.settings.active_flag
        and campaign.settings.domain_name == domain_name
    ]


def route_campaigns(messages: DataFrame, campaigns: Iterable[Campaign]) -> DataFrame:
    """Route each message row to its campaign's ``compose`` step. Rows of other campaigns are dropped."""
    return union_work(
        campaign.compose(
            messages.filter(col("campaign_id") == campaign.campaign_id),
            campaign.settings.message,
        )
        for campaign in campaigns
    )
