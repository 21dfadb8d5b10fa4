"""Pre-send message checks and delivery audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lower,
    max_by,
    percentile_approx,
    sha2,
    struct,
    trim,
    when,
)

from billherald.functions.messages import (
    EMAIL,
    PERMANENT,
    SUCCESS,
    answer_class,
    extract_channel,
    extract_run_id,
    extract_idempotency_key,
)
from billherald.functions.times import utc_date
from billherald.operators.delivery import classify_deliveries
from billherald.operators.history import CONTACTED
from billherald.operators.skew import lookup, top_k

TIMEOUT_MS = 30_000


def find_stale_addresses(messages: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return queued messages whose address no longer matches the contact lookup table."""
    matched = lookup(
        messages.withColumn("ban", trim("ban")),
        contacts.select("ban", "email", "phone"),
        ["ban"],
        "inner",
    )
    current_address = when(col("moc") == EMAIL, col("email")).otherwise(col("phone"))
    return matched.filter(
        ~lower(trim("address")).eqNullSafe(lower(trim(current_address)))
    ).select(
        "transaction_id",
        "moc",
        col("address").alias("queued_address"),
        current_address.alias("current_address"),
        when(current_address.isNull(), "REMOVED").otherwise("CHANGED").alias("finding"),
    )


def sample_messages_for_review(messages: DataFrame, sample_size: int = 25) -> DataFrame:
    """Return a sample stratified by campaign and channel, selected by transaction ID hash for reproducibility."""
    stratum_key = ["campaign_id", "moc"]
    sampled = top_k(
        messages,
        stratum_key,
        [sha2("transaction_id", 256), "transaction_id"],
        sample_size,
        "sample_nbr",
    )
    return sampled.join(
        messages.groupBy(*stratum_key).agg(count("*").alias("stratum_size")),
        stratum_key,
    )


def reconcile_contact_history(history: DataFrame, attempts: DataFrame) -> DataFrame:
    """Find mismatches between contact history and delivery responses, limited to runs present in the history."""
    recorded = history.filter(col("status") == CONTACTED).selectExpr(
        "transaction_id", "true AS recorded"
    )
    accepted = classify_deliveries(attempts).filter(col("answer_class") == SUCCESS)
    counts = (
        recorded.dropna()
        .union(accepted.selectExpr("transaction_id", "false"))
        .groupBy("transaction_id")
        .agg(
            count_if("recorded").alias("recorded_count"),
            count_if(~col("recorded")).alias("accepted_count"),
        )
    )
    finding = (
        when(col("accepted_count") == 0, "NEVER_DELIVERED")
        .when(col("recorded_count") == 0, "NOT_RECORDED")
        .when(col("accepted_count") > 1, "SENT_TWICE")
        .when(col("recorded_count") > 1, "RECORDED_TWICE")
    )
    findings = counts.withColumns(
        {"finding": finding, "run_id": extract_run_id("transaction_id")}
    ).filter("finding IS NOT NULL")
    recorded_runs = history.select(
        extract_run_id("transaction_id").alias("run_id")
    ).distinct()
    return lookup(findings, recorded_runs, ["run_id"], "left_semi").drop("run_id")


def find_partial_deliveries(attempts: DataFrame) -> DataFrame:
    """Return work items delivered on one channel but not the other, with the failed channel's last HTTP status."""
    channel_results = (
        classify_deliveries(attempts)
        .groupBy("transaction_id")
        .agg(
            bool_or(col("answer_class") == SUCCESS).alias("delivered"),
            count("*").alias("failed_attempts"),
            max_by("http_status", struct("sent_ts", "attempt_id")).alias("last_status"),
        )
        .withColumn("idempotency_key", extract_idempotency_key(col("transaction_id")))
        .filter("idempotency_key IS NOT NULL")
    )
    failure_details = struct(
        extract_channel("transaction_id").alias("missing_moc"),
        "failed_attempts",
        "last_status",
    )
    return (
        channel_results.groupBy("idempotency_key")
        .agg(
            bool_or("delivered").alias("delivered"),
            F.max(when(~col("delivered"), failure_details)).alias("missing"),
        )
        .filter("delivered AND missing IS NOT NULL")
        .select("idempotency_key", "missing.*")
        .withColumn("retryable", answer_class(col("last_status")) != PERMANENT)
    )


def estimate_delivery_latency(attempts: DataFrame) -> DataFrame:
    """Compute approximate delivery service latency percentiles per day and channel."""
    percentiles = (50, 95, 99)
    daily_stats = (
        attempts.filter("latency_ms IS NOT NULL")
        .groupBy(
            utc_date("sent_ts").alias("sent_date"),
            extract_channel("transaction_id").alias("moc"),
        )
        .agg(
            count("*").alias("attempt_count"),
            count_if(col("latency_ms") >= TIMEOUT_MS).alias("timeout_count"),
            percentile_approx("latency_ms", [pct / 100 for pct in percentiles]).alias(
                "latencies"
            ),
        )
    )
    percentile_cols = {
        f"p{pct}_ms": col("latencies")[index] for index, pct in enumerate(percentiles)
    }
    return daily_stats.withColumns(percentile_cols).drop("latencies")
