"""Queries based on sketches and models. Results are accurate within stated bounds and have no exact SQL equivalent."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from billherald.models import next_bill, rejection, unusual_bills
from billherald.operators import bills, screening
from billherald.operators.content import fan_out_channels
from billherald.operators.delivery import replay_deliveries
from billherald.operators.privacy import with_ban_hash
from billherald.operators.suppression import recent_contacts
from billherald.queries.example import HASH_KEY, RUN, accepted_items
from billherald.reports.bills import increase_quantiles
from billherald.reports.contacts import rolling_reach
from billherald.reports.messages import estimate_delivery_latency
from billherald.reports.sources import find_heavy_hitters
from billherald.session import scratch_folder
from billherald.sources.warehouse import Warehouse

MESSAGES_HELD_OUT_FROM = datetime(2026, 8, 1, tzinfo=timezone.utc)


def _bills_and_transactions(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    return bills.account_bills(
        warehouse.table("accounts"), RUN.billing_system
    ), warehouse.table("promo_transactions")


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct accounts contacted in a rolling 30-day window, per campaign and day."""
    return rolling_reach(Warehouse(spark, data_dir).table("contact_history"))


def approx_bill_increase_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quantiles of the bill increases caused by completed trade-ins."""
    tables = map(Warehouse(spark, data_dir).table, ("promo_transactions", "promotions"))
    return increase_quantiles(bills.finished_trade_ins(*tables))


def approx_delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the delivery service's daily latency percentiles per channel, for tuning timeouts and concurrency."""
    return estimate_delivery_latency(
        Warehouse(spark, data_dir).table("delivery_attempts")
    )


def approx_dominant_accounts_and_promotions(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Find the heavy-hitter accounts and promotions in the transaction feed."""
    return find_heavy_hitters(Warehouse(spark, data_dir).table("promo_transactions"))


def approx_suppression_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of recent contacts and use it to flag work items that may be suppressed."""
    warehouse = Warehouse(spark, data_dir)
    path = scratch_folder(spark, "contact-summary")
    screening.build_contact_bloom_filter(
        recent_contacts(warehouse.table("contact_history"), RUN.now)
    ).write.parquet(path)
    items = with_ban_hash(warehouse.table("work_items"), HASH_KEY)
    flagged = screening.flag_maybe_suppressed(
        items, screening.read_bloom_filter(spark, path)
    )
    return flagged.select("message_seq", "campaign_id", "ban_hash", "maybe_suppressed")


def next_bill_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a next-bill model on historical bills and promotions, and predict each account's latest bill."""
    inputs = _bills_and_transactions(Warehouse(spark, data_dir))
    return next_bill.train_and_evaluate(
        *inputs, scratch_folder(spark, "next-bill-model")
    )


def unusual_bill_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for current bills against each account's history, excluding promotion effects."""
    return unusual_bills.score_current_bills(
        *_bills_and_transactions(Warehouse(spark, data_dir))
    )


def delivery_rejection_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a rejection model on earlier delivery responses and score the later, held-out messages."""
    messages = fan_out_channels(accepted_items(spark, data_dir))
    results = replay_deliveries(
        messages,
        Warehouse(spark, data_dir).table("delivery_attempts"),
        ["moc", "address", "enqueued_ts"],
    )
    return rejection.train_and_evaluate(
        results, MESSAGES_HELD_OUT_FROM, scratch_folder(spark, "rejection-model")
    )
