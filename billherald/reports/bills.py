"""Reports on the billing impact of completed promotions."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, percentile_approx

from billherald.functions.money import as_money, total
from billherald.functions.times import truncate_to_month

SHARP_INCREASE_THRESHOLD = Decimal("20.00")


def sharp_increases(
    changes: DataFrame, threshold: Decimal = SHARP_INCREASE_THRESHOLD
) -> DataFrame:
    """Return bills that increased by at least ``threshold``."""
    return changes.filter(col("increase") >= threshold)


def estimate_accuracy(changes: DataFrame) -> DataFrame:
    """Compute monthly estimation error for bills after a completion, with the previous bill as a baseline."""
    error = col("unexplained")

    def mean(amount: Column) -> Column:
        return F.sum(amount).cast("double") / count("*")

    return (
        changes.filter("ended_count > 0")
        .groupBy(truncate_to_month("cycle_date").alias("bill_month"))
        .agg(
            count("*").alias("pair_count"),
            mean(error).alias("mean_error"),
            mean(F.abs(error)).alias("mean_abs_error"),
            count_if(F.abs(error) <= 10).alias("within_10_count"),
            mean(F.abs("increase")).alias("unchanged_mean_abs_error"),
        )
    )


def increase_quantiles(completions: DataFrame) -> DataFrame:
    """Compute approximate monthly quantiles of the credit lost per account to completed trade-ins."""
    percentiles = (50, 90, 99)
    account_increases = completions.groupBy(
        truncate_to_month("status_date").alias("end_month"), "acct_id"
    ).agg(total(-col("credit_amount")).alias("increase"))
    # The sketch stores doubles, which represent integer cents exactly.
    cents = (col("increase") * 100).cast("bigint")
    monthly_stats = account_increases.groupBy("end_month").agg(
        count("*").alias("account_count"),
        F.max("increase").alias("max_increase"),
        percentile_approx(cents, [pct / 100 for pct in percentiles]).alias("cents"),
    )
    percentile_cols = {
        f"p{pct}": as_money(col("cents")[index] * Decimal("0.01"))
        for index, pct in enumerate(percentiles)
    }
    return monthly_stats.withColumns(percentile_cols).drop("cents")
