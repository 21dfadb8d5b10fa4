"""Anomaly scores for current bills that deviate from the account's history for reasons other than promotions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    lit,
    log2,
    percentile_approx,
    size,
    sort_array,
    transform,
)

from billherald.functions.money import MONEY, median_of
from billherald.operators.bills import promotion_changes, with_promotion_changes
from billherald.operators.skew import lookup
from billherald.session import materialize

ANOMALY_THRESHOLD = 4.0

# Converts a median absolute deviation (MAD) to a standard deviation, assuming normally distributed noise.
_MAD_TO_SIGMA = 1.4826
# Weight of the peer group (bills of similar size), as an equivalent number of the account's own bills.
_PEER_WEIGHT = 4
_MIN_SPREAD = 1.0


def score_current_bills(
    bills: DataFrame, transactions: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Compute a robust z-score for each current bill. An account's first bill has a null score.

    The expected balance is the median of the account's earlier bills, each adjusted for promotions that have
    since started or ended. A short history gives a noisy MAD, so the account's MAD is shrunk toward that of
    earlier bills of similar size. Using medians prevents an old one-off charge from masking a new one.
    """
    expected = col("expected")
    adjusted_balances = col("earlier_levels")
    account_deviations = sort_array(
        transform(adjusted_balances, lambda balance: F.abs(balance - expected))
    )
    residuals = (
        with_promotion_changes(
            bills, promotion_changes(transactions), known_beforehand=False
        )
        .withColumn("expected", median_of(adjusted_balances))
        .withColumns(
            {
                "departure": col("balance") - expected,
                "earlier_bills": size(adjusted_balances),
                "own_deviation": median_of(account_deviations),
                "size_band": floor(log2(F.abs(expected) + 1)),
            }
        )
    )
    residuals = materialize(residuals.drop("earlier_levels"), "bill-departures")
    peer_stats = (
        residuals.filter("NOT current")
        .groupBy("size_band")
        .agg(percentile_approx(F.abs("departure"), 0.5).alias("peer_deviation"))
    )
    account_weight = col("earlier_bills") - 1
    weighted_sum = account_weight * col("own_deviation") + _PEER_WEIGHT * coalesce(
        "peer_deviation", "own_deviation"
    )
    sigma = greatest(
        _MAD_TO_SIGMA * weighted_sum / (account_weight + _PEER_WEIGHT), lit(_MIN_SPREAD)
    )
    score = F.round(col("departure") / sigma, 3)
    return lookup(residuals.filter("current"), peer_stats, ["size_band"]).select(
        "acct_id",
        "cycle_date",
        col("balance").alias("balance_due"),
        expected.cast(MONEY).alias("expected_balance"),
        "promotion_change",
        "earlier_bills",
        score.alias("score"),
        (F.abs(score) >= threshold).alias("unusual"),
    )
