"""Rules that select the credits and promotion transactions eligible for a customer notification."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, date_add, lit, to_date

from billherald.functions.text import normalize_code
from billherald.operators.skew import lookup, latest_per_key
from billherald.sources.schemas import TABLES

ACTIVE, FINISHED, EXPIRED = "A", "F", "E"

# Composite key for one promotion on one line. ``promo_key`` is the normalized promotion id.
PROMOTION_KEY = ("line_id", "promo_key", "promo_seq")

_VERSION_TIMESTAMP_COLUMNS = ("update_ts", "load_ts", "trans_ts")
# Versions are ordered by the timestamps; the remaining columns are only deterministic tie-breakers.
VERSION_ORDER = (
    *_VERSION_TIMESTAMP_COLUMNS,
    *(
        name
        for name in TABLES["promo_transactions"]
        if name not in (*_VERSION_TIMESTAMP_COLUMNS, *PROMOTION_KEY)
    ),
)


def with_promo_key(facts: DataFrame) -> DataFrame:
    """Add ``promo_key``, the normalized promotion id."""
    return facts.withColumn("promo_key", normalize_code("promo_id"))


def has_valid_promo_key(allow_blank: bool = False) -> Column:
    """Return whether ``promo_key`` is not null, the string "NULL" or (unless ``allow_blank``) blank. Never null."""
    return coalesce(
        ~col("promo_key").isin(["NULL"] if allow_blank else ["NULL", ""]), lit(False)
    )


def is_deleted() -> Column:
    """Return whether a transaction is soft-deleted. Never null."""
    return normalize_code("deleted_ind").eqNullSafe("Y")


def is_completed() -> Column:
    """Return whether a transaction applies the final credit of a promotion that started at credit sequence 1."""
    return (
        (col("total_count") > 0)
        & (col("applied_count") == col("total_count"))
        & (col("credit_start_seq") == 1)
        & (normalize_code("status_cd") == FINISHED)
    )


def scope_billing_system(df: DataFrame, billing_system: int) -> DataFrame:
    """Filter rows to the given billing system."""
    return df.filter(col("bill_sys_geo_id") == billing_system)


def valid_promo_ids(facts: DataFrame, allow_blank: bool = False) -> DataFrame:
    """Add ``promo_key`` and drop rows without a valid promotion id."""
    return with_promo_key(facts).filter(has_valid_promo_key(allow_blank))


def first_credits_on(
    activity: DataFrame, start_date: date = date.min, end_date: date = date.max
) -> DataFrame:
    """Filter to first promotion credits added between ``start_date`` and ``end_date``, inclusive."""
    in_date_range = col("added_date").between(
        start_date.isoformat(), end_date.isoformat()
    )
    return activity.filter(in_date_range & (col("credit_count") == 1))


def loaded_between(
    facts: DataFrame, start_date: date = date.min, end_date: date = date.max
) -> DataFrame:
    """Filter to rows with ``load_ts`` in the half-open interval ``[start_date, end_date + 1 day)``."""
    start = to_date(lit(start_date.isoformat()))
    end = date_add(lit(end_date.isoformat()), 1)
    load_ts = col("load_ts")
    return facts.filter(
        (load_ts >= start.cast("timestamp_ntz")) & (load_ts < end.cast("timestamp_ntz"))
    )


def completed_promotions(transactions: DataFrame) -> DataFrame:
    """Filter to transactions that complete a promotion."""
    return transactions.filter(is_completed())


def drop_soft_deleted(transactions: DataFrame) -> DataFrame:
    """Drop soft-deleted transactions. A null flag means not deleted."""
    return transactions.filter(~is_deleted())


def trade_in_promos(promotions: DataFrame) -> DataFrame:
    """Return the distinct ``promo_key`` values of promotions that require a trade-in."""
    trade_ins = promotions.filter(
        "trade_required_ind = 'Y' AND sub_type_cd = 'T' AND catalog_promo_id IS NOT NULL"
    )
    return trade_ins.select(
        normalize_code("catalog_promo_id").alias("promo_key")
    ).distinct()


def keep_trade_ins(
    facts: DataFrame, promotions: DataFrame, allow_blank: bool = False
) -> DataFrame:
    """Add ``promo_key`` and filter the fact rows to trade-in promotions."""
    trade_ins = trade_in_promos(promotions).filter(has_valid_promo_key(allow_blank))
    return lookup(with_promo_key(facts), trade_ins, ["promo_key"], "left_semi")


def expirations(transactions: DataFrame) -> DataFrame:
    """Return the non-deleted transactions that mark a promotion as expired."""
    return drop_soft_deleted(
        transactions.filter(normalize_code("status_cd") == EXPIRED)
    )


def expired_pairs(transactions: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Return the distinct ``(line_id, promo_key)`` pairs that ever expired, optionally restricted to ``lines``."""
    expired = with_promo_key(expirations(transactions)).select("line_id", "promo_key")
    if lines is not None:
        expired = lookup(expired, lines.select("line_id"), ["line_id"], "left_semi")
    return expired.distinct()


def drop_expired_pairs(facts: DataFrame, expired: DataFrame) -> DataFrame:
    """Anti-join the fact rows against the output of :func:`expired_pairs` on ``line_id`` and ``promo_key``."""
    return lookup(facts, expired, ["line_id", "promo_key"], "left_anti")


def drop_ever_expired(facts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Drop fact rows whose ``(line_id, promo_key)`` pair has ever expired."""
    return drop_expired_pairs(facts, expired_pairs(transactions))


def latest_versions(
    transactions: DataFrame,
    within: Sequence[str] = (),
    through: str = VERSION_ORDER[-1],
    **aggregates: Column,
) -> DataFrame:
    """Return the latest version of each promotion on each line, with ``within`` as additional grouping columns.

    Columns after ``through`` in ``VERSION_ORDER`` cannot affect the earlier ones, so they are not read.
    """
    order_cols = VERSION_ORDER[: VERSION_ORDER.index(through) + 1]
    return latest_per_key(
        transactions, [*within, *PROMOTION_KEY], order_cols, **aggregates
    )


def first_trade_in_credits(
    activity: DataFrame,
    promotions: DataFrame,
    transactions: DataFrame,
    billing_system: int,
    start_date: date = date.min,
    end_date: date = date.max,
) -> DataFrame:
    """Return the first credits of trade-in promotions that never expired on their line. Duplicates are kept."""
    credits = first_credits_on(
        scope_billing_system(activity, billing_system), start_date, end_date
    )
    # Few lines have a first credit on any given day, so filter the history to those lines before deduplicating.
    expired = expired_pairs(transactions, credits)
    return drop_expired_pairs(
        keep_trade_ins(credits, promotions, allow_blank=True), expired
    )


def trade_in_completions(transactions: DataFrame, promotions: DataFrame) -> DataFrame:
    """Return every transaction version that completes a trade-in promotion.

    Versions are filtered before the latest is selected, so a later deleted or reopened version does not
    mask a completion.
    """
    return keep_trade_ins(
        drop_soft_deleted(completed_promotions(transactions)), promotions
    )
