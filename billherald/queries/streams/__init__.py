"""Queries that run each streaming job until all available input files are processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from billherald.operators.eligibility import PROMOTION_KEY
from billherald.queries.example import HASH_KEY
from billherald.session import scratch_folder
from billherald.sources.warehouse import Warehouse
from billherald.streaming.answers import (
    DeliveryHealth,
    OverdueWork,
    RetryQueues,
    union_work_and_responses,
)
from billherald.streaming.feeds import (
    CompletedPromotions,
    ExpiredPromotions,
    FirstCredits,
    LatestContacts,
)
from billherald.streaming.work import DedupeWork, SuppressWork


def dedupe_work_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate work items, regardless of how often or how late they are republished."""
    deduplicated = DedupeWork(spark, scratch_folder(spark, "dedupe")).drain(
        Warehouse(spark, data_dir).stream("work_items")
    )
    return deduplicated.select(
        "idempotency_key", "message_seq", "enqueued_ts", "run_id", "campaign_id"
    )


def suppress_work_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow at most one work item per campaign and account within a 30-day window."""
    job = SuppressWork(spark, scratch_folder(spark, "suppress"), HASH_KEY)
    return job.drain(Warehouse(spark, data_dir).stream("work_items"))


def retry_or_dead_letter_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the retry and dead-letter queues."""
    job = RetryQueues(spark, scratch_folder(spark, "retry-lists"))
    return job.drain(Warehouse(spark, data_dir).stream("delivery_attempts"))


def latest_contact_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest contact per campaign and account as the suppression lookup table."""
    job = LatestContacts(spark, scratch_folder(spark, "latest-contacts"))
    return job.drain(Warehouse(spark, data_dir).stream("contact_history")).select(
        "campaign_id",
        "ban_hash",
        "history_id",
        "channel_type",
        "contact_ts",
        "reason",
        "suppressed_until",
    )


def first_credits_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each day's pending-credit accounts incrementally so that late-arriving activity is included."""
    warehouse = Warehouse(spark, data_dir)
    return FirstCredits(warehouse, scratch_folder(spark, "first-credits")).drain(
        warehouse.stream("pending_activity")
    )


def expired_promotions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track promotions that have ever expired on a line so first-credit checks avoid a full history scan."""
    job = ExpiredPromotions(spark, scratch_folder(spark, "expirations"))
    return job.drain(Warehouse(spark, data_dir).stream("promo_transactions"))


def completed_promotions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect and deduplicate completed trade-ins in the transaction feed."""
    warehouse = Warehouse(spark, data_dir)
    job = CompletedPromotions(warehouse, scratch_folder(spark, "completions"))
    return job.drain(warehouse.stream("promo_transactions")).select(
        *PROMOTION_KEY,
        "acct_id",
        "credit_amount",
        "update_ts",
        "first_load_ts",
        "version_count",
    )


def delivery_health_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor delivery successes and permanent and transient failures per hour and channel, and flag outages."""
    job = DeliveryHealth(spark, scratch_folder(spark, "delivery-health"))
    return job.drain(Warehouse(spark, data_dir).stream("delivery_attempts"))


def overdue_work_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match work items to delivery responses and report items not delivered within an hour."""
    streams = map(
        Warehouse(spark, data_dir).stream, ("work_items", "delivery_attempts")
    )
    return OverdueWork(spark, scratch_folder(spark, "overdue-work")).drain(
        union_work_and_responses(*streams)
    )
