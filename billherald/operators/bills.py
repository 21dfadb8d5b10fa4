"""Per-account bill history and the promotion changes between consecutive bills.

Rows are aggregated to one per account and day before any window or range join, so an account's row count
in a task is bounded by the number of days rather than by its number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    lag,
    lead,
    lit,
    sort_array,
    struct,
    to_date,
    transform,
    when,
)

from billherald.functions.money import as_money, total
from billherald.functions.text import normalize_code
from billherald.operators import eligibility
from billherald.operators.eligibility import PROMOTION_KEY

# Promotion change types. Each becomes a column holding the expected increase in the bill.
CHANGE_KINDS = ("finished", "expired", "started")


def bill_window() -> WindowSpec:
    """Return a window partitioned by account and ordered by cycle date, oldest first."""
    return Window.partitionBy("acct_id").orderBy("cycle_date")


def account_bills(accounts: DataFrame, billing_system: int) -> DataFrame:
    """Return one bill per account and cycle, with its maximum balance and the previous bill's date and balance."""
    statements = eligibility.scope_billing_system(accounts, billing_system).select(
        "acct_id", inline("statements")
    )
    bills = (
        statements.dropna(subset=["cycle_date", "balance_due"])
        .groupBy("acct_id", "cycle_date")
        .agg(
            F.max("balance_due").alias("balance"),
            bool_or(col("current_ind").eqNullSafe("Y")).alias("current"),
        )
    )
    return bills.withColumns(
        {
            "previous_date": lag("cycle_date").over(bill_window()),
            "previous_balance": lag("balance").over(bill_window()),
            "newest": lead("cycle_date").over(bill_window()).isNull(),
        }
    )


def finished_trade_ins(transactions: DataFrame, promotions: DataFrame) -> DataFrame:
    """Return each trade-in's latest completion record, dropping those with a null account or status date."""
    completions = eligibility.trade_in_completions(transactions, promotions)
    return eligibility.latest_versions(completions, through="credit_amount").dropna(
        subset=["acct_id", "status_date"]
    )


def _join_days_since_previous_bill(
    bills: DataFrame, daily_totals: DataFrame
) -> DataFrame:
    """Left-join each bill to its account's daily totals in the range ``[previous_date, cycle_date)``."""
    join_condition = expr(
        "acct_id = day_acct_id AND status_date >= previous_date AND status_date < cycle_date"
    )
    return bills.join(
        daily_totals.withColumnRenamed("acct_id", "day_acct_id"), join_condition, "left"
    )


def bill_changes(bills: DataFrame, completed_trade_ins: DataFrame) -> DataFrame:
    """Compute the ``increase`` between consecutive bills and the part ``explained`` by trade-ins ending between them."""
    daily_totals = completed_trade_ins.groupBy("acct_id", "status_date").agg(
        count("*").alias("ended"), total(-col("credit_amount")).alias("lost_credit")
    )
    bill_deltas = bills.filter("previous_date IS NOT NULL").withColumn(
        "increase", as_money(col("balance") - col("previous_balance"))
    )
    return (
        _join_days_since_previous_bill(bill_deltas, daily_totals)
        .groupBy("acct_id", "cycle_date", "previous_date", "increase")
        .agg(
            coalesce(F.sum("ended"), lit(0)).alias("ended_count"),
            total("lost_credit").alias("explained"),
        )
        .withColumn("unexplained", as_money(col("increase") - col("explained")))
    )


def promotion_changes(transactions: DataFrame) -> DataFrame:
    """Sum the monthly credit added or removed by promotions of any type, per account, status date and load date.

    Events are deduplicated per promotion and change type, keeping the earliest loaded version.
    """
    status = normalize_code("status_cd")
    change_type = (
        when(status == eligibility.FINISHED, "finished")
        .when(status == eligibility.EXPIRED, "expired")
        .when((status == eligibility.ACTIVE) & (col("applied_count") == 1), "started")
    )
    events = eligibility.drop_soft_deleted(
        eligibility.with_promo_key(transactions)
    ).withColumn("kind", change_type)
    earliest_events = (
        events.dropna(
            subset=["kind", "acct_id", "status_date", "load_ts", "credit_amount"]
        )
        .groupBy("acct_id", *PROMOTION_KEY, "kind")
        .agg(F.min(struct("load_ts", "status_date", "credit_amount")).alias("first"))
        .select("acct_id", "kind", "first.*")
    )
    increase = when(col("kind") == "started", col("credit_amount")).otherwise(
        -col("credit_amount")
    )
    return earliest_events.groupBy(
        "acct_id", "status_date", to_date("load_ts").alias("load_date")
    ).agg(
        *(
            F.sum(when(col("kind") == name, increase)).alias(name)
            for name in CHANGE_KINDS
        )
    )


def with_promotion_changes(
    bills: DataFrame, changes: DataFrame, known_beforehand: bool
) -> DataFrame:
    """Add the total for each change type since the previous bill, and ``earlier_levels``.

    ``earlier_levels`` holds all earlier balances, adjusted to the promotions active for this bill. With
    ``known_beforehand``, only changes loaded before a bill's cycle date count toward it.
    """
    is_included = (
        col("load_date") < col("cycle_date") if known_beforehand else lit(True)
    )
    enriched = (
        _join_days_since_previous_bill(bills, changes)
        .groupBy(*bills.columns)
        .agg(
            *(total(when(is_included, col(name))).alias(name) for name in CHANGE_KINDS)
        )
        .withColumn("promotion_change", as_money(sum(map(col, CHANGE_KINDS))))
        .withColumn("drift", F.sum("promotion_change").over(bill_window()))
    )
    preceding_window = bill_window().rowsBetween(Window.unboundedPreceding, -1)
    base_balances = collect_list(col("balance") - col("drift")).over(preceding_window)
    adjusted = sort_array(
        transform(
            "earlier_levels", lambda balance: (balance + col("drift")).cast("double")
        )
    )
    return (
        enriched.withColumn("earlier_levels", base_balances)
        .withColumn("earlier_levels", adjusted)
        .drop("drift")
    )
