"""Derive message content from the ``candidate`` summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    dayofmonth,
    explode,
    lit,
    struct,
    transform,
    when,
)

from billherald.functions.messages import EMAIL, SMS, transaction_id
from billherald.functions.money import MONEY, as_money
from billherald.functions.text import last_four, empty_to_null
from billherald.functions.times import format_month, utc_date
from billherald.operators.contacts import resolve_contacts

# Display labels for a credit with no type and for an expiring promotion.
DEFAULT_CREDIT_TYPE = "Trade In"
PROMOTION_LABEL = "Trade-In"


def fan_out_channels(items: DataFrame) -> DataFrame:
    """Explode items to one row per channel with an address, adding ``moc``, ``address`` and ``transaction_id``."""
    resolved = resolve_contacts(items, col("candidate"))
    address_by_channel = create_map(lit(EMAIL), "email", lit(SMS), "phone")
    return (
        resolved.select("*", explode(address_by_channel).alias("moc", "address"))
        .filter("address IS NOT NULL")
        .withColumns(
            {
                "transaction_id": transaction_id("idempotency_key", "moc"),
                "ban_last4": last_four("candidate.ban"),
            }
        )
        .drop("email", "phone")
    )


def posting_month(close_day: Column, as_of_date: Column) -> Column:
    """Return a credit's posting month: this month, or the next if the bill has closed or ``close_day`` is null."""
    return format_month(
        as_of_date, when(close_day >= dayofmonth(as_of_date), 0).otherwise(1)
    )


def with_displayed_credits(items: DataFrame) -> DataFrame:
    """Add the displayed ``credits`` and the ``bill_month`` in which they post, as of the enqueue date."""

    def format_credit(detail: Column, index: Column) -> Column:
        credit_type = coalesce(
            empty_to_null(detail.credit_type), lit(DEFAULT_CREDIT_TYPE)
        )
        return struct(
            (index + 1).alias("sequence"),
            credit_type.alias("credit_type"),
            coalesce(empty_to_null(detail.credit_name), credit_type).alias(
                "credit_name"
            ),
            as_money(detail.credit_amount).alias("credit_amount"),
            last_four(detail.phone_number).alias("line_last4"),
            coalesce(empty_to_null(detail.posting_date), "bill_month").alias(
                "posting_date"
            ),
        )

    month = posting_month(col("candidate.bill_close_day"), utc_date("enqueued_ts"))
    return items.withColumn("bill_month", month).withColumn(
        "credits", transform("candidate.first_details", format_credit)
    )


def promo_list(items: DataFrame) -> DataFrame:
    """Add the ``promotions`` displayed in the message."""

    def format_promotion(detail: Column, index: Column) -> Column:
        return struct(
            (index + 1).alias("sequence"),
            lit(PROMOTION_LABEL).alias("promo_type"),
            lit(PROMOTION_LABEL).alias("promo_name"),
            as_money(detail.credit_amount).alias("promo_amount"),
            last_four(detail.phone_number).alias("line_last4"),
        )

    return items.withColumn(
        "promotions", transform("candidate.first_details", format_promotion)
    )


def bill_months(items: DataFrame) -> DataFrame:
    """Add the current and next billing months."""
    cycle_date = col("candidate.current_bill_cycle_date")
    return items.withColumns(
        {
            "curr_bill_month": format_month(cycle_date),
            "next_bill_month": format_month(cycle_date, 1),
        }
    )


def estimated_next_total(balance: Column | str, expiring_total: Column | str) -> Column:
    """Subtract the expiring credits from the balance. Amounts are signed, so negative credits raise the total."""
    return (as_money(balance) - as_money(expiring_total)).try_cast(MONEY)


def bill_impact(items: DataFrame) -> DataFrame:
    """Add the current total, the sum of all expiring credits, the estimated next total and the promotion count."""
    balance_col = "candidate.current_total_balance_due"
    expiring_col = "candidate.detail_total"
    promo_count = coalesce(
        "candidate.current_promo_count", "candidate.completed_promo_count", lit(0)
    )
    return items.withColumns(
        {
            "current_total": as_money(balance_col),
            "expiring_total": as_money(expiring_col),
            "estimated_next_total": estimated_next_total(balance_col, expiring_col),
            "promo_count": promo_count.try_cast("int"),
        }
    )
