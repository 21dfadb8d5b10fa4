"""Derive promotion state over time from versioned transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    lag,
    lead,
    row_number,
    when,
)

from billherald.functions.money import total
from billherald.functions.text import normalize_code
from billherald.functions.times import truncate_to_month
from billherald.operators.eligibility import (
    ACTIVE,
    PROMOTION_KEY,
    drop_soft_deleted,
    keep_trade_ins,
    latest_versions,
    has_valid_promo_key,
    valid_promo_ids,
)
from billherald.operators.skew import latest_per_key


def versioning_error() -> Column:
    """Return the reason a transaction is not a valid promotion version, or null if it is valid."""
    return (
        when(col("line_id").isNull(), "No line")
        .when(~has_valid_promo_key(), "No promotion id")
        .when(col("promo_seq").isNull(), "No promotion sequence")
        .when(col("update_ts").isNull(), "No update time")
    )


def live_promotions(latest_records: DataFrame) -> DataFrame:
    """Drop promotions whose latest version is soft-deleted, and add the normalized ``status``."""
    return drop_soft_deleted(latest_records).withColumn(
        "status", normalize_code("status_cd")
    )


def status_periods(transactions: DataFrame) -> DataFrame:
    """Build each promotion's status history as contiguous, non-overlapping periods (SCD Type 2).

    Versions are first deduplicated to one per day, so each window partition is bounded by the number of days.
    """
    events = live_promotions(valid_promo_ids(transactions)).dropna(
        subset=[*PROMOTION_KEY, "status", "status_date"]
    )
    daily_statuses = latest_per_key(
        events,
        [*PROMOTION_KEY, "status_date"],
        ["update_ts", "load_ts", "trans_ts", "status"],
    )
    promotion_window = Window.partitionBy(*PROMOTION_KEY)
    ordered_window = promotion_window.orderBy("status_date")
    status_changes = daily_statuses.select(
        *PROMOTION_KEY,
        "status_date",
        "status",
        lag("status").over(ordered_window).alias("previous_status"),
        row_number().over(ordered_window).alias("day_nbr"),
        count("*").over(promotion_window).alias("day_count"),
    ).filter("status IS DISTINCT FROM previous_status")
    return status_changes.select(
        *PROMOTION_KEY,
        col("status_date").alias("valid_from"),
        lead("status_date").over(ordered_window).alias("valid_to"),
        "status",
        (
            coalesce(lead("day_nbr").over(ordered_window), col("day_count") + 1)
            - col("day_nbr")
        ).alias("event_days"),
    )


def upcoming_expiry(
    transactions: DataFrame, promotions: DataFrame, bills_ahead: int = 3
) -> DataFrame:
    """Aggregate active trade-ins that expire within ``bills_ahead`` bills by account and ``final_month``."""
    valid_versions = keep_trade_ins(transactions, promotions).filter(
        versioning_error().isNull()
    )
    remaining_credits = col("total_count").cast("bigint") - col("applied_count")
    expiring_promotions = (
        live_promotions(latest_versions(valid_versions))
        .filter((col("status") == ACTIVE) & remaining_credits.between(1, bills_ahead))
        .dropna(subset=["acct_id", "next_credit_date"])
    )
    final_month = add_months(
        truncate_to_month("next_credit_date"), (remaining_credits - 1).cast("int")
    )
    return expiring_promotions.groupBy("acct_id", final_month.alias("final_month")).agg(
        count("*").alias("promo_count"),
        count_distinct("line_id").alias("line_count"),
        total(-col("credit_amount")).alias("bill_increase"),
    )
