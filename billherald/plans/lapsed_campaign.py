"""A custom campaign, defined outside the shared pipeline, that notifies accounts of a lapsed promotion."""

from __future__ import annotations

from datetime import timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, trim

from billherald.operators.contacts import collapse_contacts
from billherald.operators.eligibility import expirations, scope_billing_system
from billherald.operators.payloads import with_payload
from billherald.operators.skew import lookup
from billherald.plans.campaigns import Campaign
from billherald.settings import CampaignSettings, MessageSettings, Run
from billherald.sources.warehouse import Warehouse


def lapsed_accounts(warehouse: Warehouse, run: Run) -> DataFrame:
    """Return accounts with a promotion that expired before the run date, joined to their contact details."""
    run_date = run.now.astimezone(timezone.utc).date()
    lapses = expirations(warehouse.table("promo_transactions")).filter(
        col("status_date") < run_date
    )
    latest_lapses = lapses.groupBy("acct_id").agg(
        F.max("status_date").alias("lapsed_on")
    )
    accounts = scope_billing_system(
        warehouse.table("accounts"), run.billing_system
    ).filter("trim(ban) != ''")
    return (
        lookup(accounts, latest_lapses, ["acct_id"], "inner")
        .groupBy(trim("ban").alias("ban"))
        .agg(F.max("lapsed_on").alias("lapsed_on"))
        .join(collapse_contacts(warehouse.table("contact_profiles")), "ban", "left")
    )


def lapse_payloads(messages: DataFrame, settings: MessageSettings) -> DataFrame:
    """Add a ``payload`` column containing the account's latest lapse date."""
    return with_payload(
        messages, settings, {"lapsedOn": col("candidate.extras.lapsed_on")}
    )


LAPSED_CAMPAIGN = Campaign(
    CampaignSettings(
        "PROMOTION_LAPSED",
        active_flag=True,
        message=MessageSettings(
            email_template="lapsed",
            sms_template="lapsed",
            subject="Your promotion has lapsed",
        ),
    ),
    lapsed_accounts,
    lapse_payloads,
    extra_fields=("lapsed_on",),
)
