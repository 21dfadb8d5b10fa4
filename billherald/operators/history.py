"""Contact history: one row per channel outcome. Addresses are not stored and account numbers are hashed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    format_string,
    lit,
    upper,
    when,
)

from billherald.functions.messages import (
    CHANNELS,
    derive_id,
    extract_run_id,
    transaction_id,
)
from billherald.functions.times import truncate_to_month

CONTACTED = "CONTACTED"
SUPPRESSED = "SUPPRESSED"
EXCLUDED = "EXCLUDED"
FAILED = "FAILED"
STATUSES = (CONTACTED, SUPPRESSED, EXCLUDED, FAILED)
CHANNEL_TYPES = tuple(channel.upper() for channel in CHANNELS)


def validate_outcomes(outcomes: DataFrame) -> DataFrame:
    """Uppercase each outcome's status and channel, and set ``problem`` to an error message if either is unsupported."""
    status = upper("status")
    channel = upper("channel_type")
    error_message = when(
        ~coalesce(status.isin(*STATUSES), lit(False)),
        format_string("Unsupported status: '%s'", "status"),
    ).when(
        ~coalesce(channel.isin(*CHANNEL_TYPES), lit(False)),
        format_string("Unsupported channel: '%s'", "channel_type"),
    )
    return outcomes.withColumns(
        {"problem": error_message, "status": status, "channel_type": channel}
    )


def build_history_rows(messages: DataFrame, status: str) -> DataFrame:
    """Build one history row per message, timestamped with its work item's enqueue time."""
    return messages.select(
        derive_id("transaction_id", lit(status)).alias("history_id"),
        "ban_hash",
        "campaign_id",
        upper("moc").alias("channel_type"),
        lit(status).alias("status"),
        lit(None).cast("string").alias("reason_code"),
        "transaction_id",
        col("enqueued_ts").alias("contact_ts"),
        col("enqueued_ts").alias("created_ts"),
    )


def build_suppressed_rows(items: DataFrame) -> DataFrame:
    """Build a SUPPRESSED history row per item for both channels, even if a channel has no address."""
    exploded = items.withColumn("moc", explode(lit(list(CHANNELS))))
    return build_history_rows(
        exploded.withColumn("transaction_id", transaction_id("idempotency_key", "moc")),
        SUPPRESSED,
    )


def prune_to_date_range(
    history: DataFrame, start_date: Column, end_date: Column
) -> DataFrame:
    """Filter history to a date range so that other files are pruned. No-op without a ``contact_month`` column."""
    if "contact_month" not in history.columns:
        return history
    in_month_range = col("contact_month").between(
        truncate_to_month(start_date), truncate_to_month(end_date)
    )
    return history.filter(
        in_month_range & col("contact_date").between(start_date, end_date)
    )


def filter_run_records(history: DataFrame) -> DataFrame:
    """Filter to rows written by a run and add ``run_id``. Manual contacts have no run id and are dropped."""
    return history.filter(col("transaction_id").contains(":")).withColumn(
        "run_id", extract_run_id("transaction_id")
    )
