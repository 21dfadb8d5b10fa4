"""Reports on campaign reach, contact frequency and suppression violations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    lag,
    lit,
    sequence,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_date,
    unix_micros,
    when,
)

from billherald.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, utc_date
from billherald.operators.history import filter_run_records
from billherald.operators.skew import with_running_aggregates
from billherald.operators.suppression import (
    SUPPRESSION_KEY,
    filter_contacted,
    contacted_within,
    with_last_contact,
)
from billherald.settings import DEFAULT_WINDOW_DAYS

# Theta sketches with 2^14 entries are exact up to that cardinality, with about 0.8% relative error above it.
_SKETCH_LG_K = 14


def suppression_violations(
    history: DataFrame, campaign_id: str, window_days: int = DEFAULT_WINDOW_DAYS
) -> DataFrame:
    """Find runs that contacted an account within the suppression window of a previous run's contact."""
    contacts = (
        filter_run_records(
            filter_contacted(history).filter(col("campaign_id") == campaign_id)
        )
        .groupBy("ban_hash", "run_id")
        .agg(F.min("contact_ts").alias("contact_ts"))
        .withColumn("previous", struct("contact_ts", "run_id"))
    )
    with_previous = with_running_aggregates(
        contacts,
        ["ban_hash"],
        ["contact_ts", "run_id"],
        {"previous": F.max},
        inclusive=False,
    )
    gap_micros = unix_micros("contact_ts") - unix_micros("previous.contact_ts")
    return with_previous.filter(gap_micros <= window_days * MICROS_PER_DAY).select(
        "ban_hash",
        "run_id",
        "contact_ts",
        col("previous.run_id").alias("previous_run_id"),
        floor(gap_micros / MICROS_PER_HOUR).cast("int").alias("gap_hours"),
    )


def contact_frequency(history: DataFrame) -> DataFrame:
    """Compute total and peak seven-day contact counts per account, counting each campaign once per day.

    Contacts are pre-aggregated by day, which limits each account's window partition to one row per date.
    """
    contacts = (
        filter_contacted(history)
        .select(*SUPPRESSION_KEY, utc_date("contact_ts").alias("day"))
        .distinct()
    )
    campaign_counts = contacts.groupBy("ban_hash").agg(
        count_distinct("campaign_id").alias("campaign_count")
    )
    account_window = Window.partitionBy("ban_hash").orderBy(unix_date("day"))
    frequency_cols = {
        "in_7_days": F.sum("count").over(account_window.rangeBetween(-6, 0)),
        "gap_days": when(col("count") > 1, 0).otherwise(
            datediff("day", lag("day").over(account_window))
        ),
    }
    account_stats = (
        contacts.groupBy("ban_hash", "day")
        .count()
        .withColumns(frequency_cols)
        .groupBy("ban_hash")
        .agg(
            F.sum("count").alias("contact_count"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.max("in_7_days").alias("max_in_7_days"),
            F.min("gap_days").alias("min_gap_days"),
        )
    )
    return account_stats.join(campaign_counts, "ban_hash").select(
        "ban_hash",
        "contact_count",
        "campaign_count",
        "first_date",
        "last_date",
        "max_in_7_days",
        "min_gap_days",
    )


def compare_windows(
    items: DataFrame, history: DataFrame, windows: Sequence[int]
) -> DataFrame:
    """Count the items and accounts per campaign that each window length (in days) would suppress.

    An item's latest contact determines suppression for every window, so only one history lookup is needed.
    """
    item_windows = with_last_contact(items, history, max(windows)).withColumn(
        "window_days", explode(lit(list(windows)))
    )
    account_counts = item_windows.groupBy(*SUPPRESSION_KEY, "window_days").agg(
        count("*").alias("items"),
        count_if(contacted_within(col("window_days"))).alias("held"),
    )
    return account_counts.groupBy("campaign_id", "window_days").agg(
        F.sum("items").alias("item_count"),
        F.sum("held").alias("suppressed_count"),
        count_if(col("held") > 0).alias("suppressed_accounts"),
    )


def rolling_reach(
    history: DataFrame, window_days: int = DEFAULT_WINDOW_DAYS
) -> DataFrame:
    """Estimate the distinct accounts contacted per campaign, both daily and over a trailing window.

    Builds one theta sketch per campaign and day, then unions the daily sketches in each window.
    """
    daily_sketches = (
        filter_contacted(history)
        .groupBy("campaign_id", utc_date("contact_ts").alias("day"))
        .agg(
            count("*").alias("contacts"),
            theta_sketch_agg("ban_hash", _SKETCH_LG_K).alias("accounts"),
        )
    )
    exploded = daily_sketches.withColumn(
        "contact_date", explode(sequence("day", date_add("day", window_days - 1)))
    )
    is_same_day = col("day") == col("contact_date")
    return (
        exploded.groupBy("campaign_id", "contact_date")
        .agg(
            F.max(when(is_same_day, col("contacts"))).alias("contact_count"),
            F.max(when(is_same_day, theta_sketch_estimate("accounts"))).alias(
                "daily_accounts"
            ),
            theta_sketch_estimate(theta_union_agg("accounts", _SKETCH_LG_K)).alias(
                f"accounts_{window_days}_days"
            ),
        )
        .filter("contact_count IS NOT NULL")
    )
