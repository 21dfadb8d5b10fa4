"""Queries that validate queued work items and build messages from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, sha2, size

from billherald.operators import content, validation, work
from billherald.operators.contacts import build_contact_lookup
from billherald.operators.linking import hold_shared_addresses
from billherald.operators.payloads import platform_name, template_id
from billherald.plans.campaigns import (
    CREDIT_CAMPAIGN,
    EXPIRY_CAMPAIGN,
    STANDARD_CAMPAIGNS,
    route_campaigns,
)
from billherald.plans.queue import WorkQueue
from billherald.queries.example import OTHER_DOMAINS_KEY, RUN, WORK_KEY, accepted_items
from billherald.reports import messages as reports
from billherald.session import materialize, scratch_folder
from billherald.settings import DEFAULT_DOMAIN, PENDING_CREDITS, PROMOTION_EXPIRY
from billherald.sources.exports import write_payloads_jsonl
from billherald.sources.warehouse import Warehouse


def _with_payload_files(messages: DataFrame) -> DataFrame:
    materialized = materialize(messages, "messages")
    write_payloads_jsonl(
        materialized, scratch_folder(messages.sparkSession, "payloads")
    )
    return materialized


def triage_work_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each queued item a ``verdict`` and write those not accepted to a rejects table."""
    triaged = materialize(
        work.triage_items(Warehouse(spark, data_dir).table("work_items")).drop(
            "candidate"
        ),
        "triage",
    )
    work.rejected(triaged).write.parquet(scratch_folder(spark, "rejected-work"))
    return triaged.select(
        "message_seq",
        "run_id",
        "campaign_id",
        "ban",
        "account_id",
        "attempt_count",
        "verdict",
    )


def fan_out_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each accepted item into one message row per usable channel."""
    return content.fan_out_channels(accepted_items(spark, data_dir)).select(
        "transaction_id",
        "message_seq",
        "campaign_id",
        "moc",
        "address",
        "first_name",
        "online_registered",
        "ban_last4",
    )


def credit_message_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credits displayed in each pending-credit message, with their posting month."""
    items = accepted_items(spark, data_dir, PENDING_CREDITS)
    return content.with_displayed_credits(items).select(
        "message_seq", inline("credits")
    )


def expiry_message_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expiring promotions displayed in each promotion-expiry message."""
    items = accepted_items(spark, data_dir, PROMOTION_EXPIRY)
    return content.promo_list(items).select("message_seq", inline("promotions"))


def expiry_bill_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each queued account's next bill after its promotional credits expire."""
    return content.bill_impact(
        content.bill_months(accepted_items(spark, data_dir, PROMOTION_EXPIRY))
    ).select(
        "message_seq",
        "curr_bill_month",
        "next_bill_month",
        "current_total",
        "expiring_total",
        "estimated_next_total",
        "promo_count",
    )


def credit_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build email and SMS payloads for pending credits and write them as JSON Lines."""
    messages = CREDIT_CAMPAIGN.messages(
        accepted_items(spark, data_dir, PENDING_CREDITS)
    ).select(
        "transaction_id",
        "moc",
        "address",
        platform_name(CREDIT_CAMPAIGN.settings.message).alias("platform"),
        size("credits").alias("shown_count"),
        "payload",
    )
    return _with_payload_files(messages)


def expiry_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build email and SMS payloads for expiring promotions and write them as JSON Lines."""
    messages = EXPIRY_CAMPAIGN.messages(
        accepted_items(spark, data_dir, PROMOTION_EXPIRY)
    ).select(
        "transaction_id",
        "moc",
        "address",
        template_id(EXPIRY_CAMPAIGN.settings.message).alias("template_id"),
        "estimated_next_total",
        size("promotions").alias("shown_count"),
        "payload",
    )
    return _with_payload_files(messages)


def message_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample stratified by campaign and channel, building and writing only its payloads."""
    items = accepted_items(spark, data_dir).select(
        "campaign_id", "idempotency_key", "enqueued_ts", "candidate"
    )
    sample = materialize(
        reports.sample_messages_for_review(
            content.fan_out_channels(materialize(items, "accepted"))
        ),
        "sample",
    )
    write_payloads_jsonl(
        route_campaigns(sample, STANDARD_CAMPAIGNS), scratch_folder(spark, "payloads")
    )
    return sample.select(
        "campaign_id", "moc", "sample_nbr", "transaction_id", "address", "stratum_size"
    )


def shared_address_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppress all but one message per campaign and week to each address shared by many accounts."""
    messages = content.fan_out_channels(accepted_items(spark, data_dir)).select(
        "transaction_id", "message_seq", "enqueued_ts", "campaign_id", "moc", "address"
    )
    flagged = hold_shared_addresses(materialize(messages, "messages"))
    return flagged.select(
        "transaction_id", "contact", "week_start", "held", "kept_transaction_id"
    )


def stale_queued_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find queued messages whose address no longer matches the account's current contact details."""
    contact_lookup = build_contact_lookup(
        Warehouse(spark, data_dir).table("contact_profiles")
    )
    return reports.find_stale_addresses(
        content.fan_out_channels(accepted_items(spark, data_dir)), contact_lookup
    )


def protect_work_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encrypt work items with their domain's key, decrypt with the billing key and quarantine those that fail."""
    folder = scratch_folder(spark, "queue")
    writer = WorkQueue(spark, folder, OTHER_DOMAINS_KEY, {DEFAULT_DOMAIN: WORK_KEY})
    reader = WorkQueue(spark, folder, WORK_KEY)
    decrypted = reader.decrypt(
        writer.store(RUN.run_id, Warehouse(spark, data_dir).table("work_items"))
    )
    reader.set_aside(RUN.run_id, decrypted)
    return decrypted.select(
        "message_seq",
        "readable",
        "run_id",
        "campaign_id",
        "ban",
        "idempotency_key",
        "attempt_count",
        "manual_run",
        sha2("source_context", 256).alias("context_sha256"),
    )


def validate_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the required fields missing from each queued candidate."""
    validated = validation.validate_contexts(
        Warehouse(spark, data_dir).table("work_items")
    )
    return validated.select("message_seq", "is_valid", "errors")


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize valid and invalid counts and the most common errors for each run."""
    return validation.validation_summary(
        validation.validate_contexts(Warehouse(spark, data_dir).table("work_items"))
    )


def validate_contact_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each profile's email and fallback login are valid email addresses."""
    profiles = Warehouse(spark, data_dir).table("contact_profiles")
    return validation.validate_emails(profiles.select("ban", "email", "profile_login"))
