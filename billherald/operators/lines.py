"""Joins that enrich a line with its account, bill cycle and organization.

Where duplicate lookup rows would fan out a line, the lookup is aggregated to one row per key and the
multiplicity is tracked in the line's ``copies`` column. The rollup gives the same result from far fewer rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    date_format,
    lit,
    size,
    struct,
    transform,
)

from billherald.functions.text import whole_number
from billherald.operators.eligibility import scope_billing_system
from billherald.operators.skew import lookup, join_bucketed_table
from billherald.sources.warehouse import Warehouse

ACCOUNT_KEY = ("acct_id", "bill_sys_geo_id")
CYCLE_KEY = ("bill_cycle_id", "market_id")

# Company-paid organizations that have a name, a reporting account and a small-business classification.
SMALL_BUSINESS_PREDICATE = """
    liability_cd = 'CRU' AND reporting_acct_nbr IS NOT NULL AND fan_name IS NOT NULL
    AND (entity_type_cd = 'SBA' OR segment_desc = 'MID-MARKET SMALL')
"""


def scale_multiplicity(lines: DataFrame, factor: Column) -> DataFrame:
    """Multiply each line's ``copies`` by ``factor``, treating a missing column as 1."""
    return lines.withColumn(
        "copies", factor * col("copies") if "copies" in lines.columns else factor
    )


def small_business_segment(organizations: DataFrame) -> DataFrame:
    """Return the distinct ``fan`` numbers of small-business organizations."""
    return (
        organizations.filter(SMALL_BUSINESS_PREDICATE)
        .select(whole_number("fan_id").alias("fan"))
        .dropna()
        .distinct()
    )


def current_statements() -> Column:
    """Return an account row's statements that are flagged as current, or an empty array if there are none."""
    return coalesce(
        F.filter("statements", lambda statement: statement.current_ind == "Y"), array()
    )


def join_subscription(
    facts: DataFrame,
    subscriptions: DataFrame,
    keys: Sequence[str],
    bucketed_by: Sequence[str] = (),
) -> DataFrame:
    """Join facts to subscriptions. Columns present on both sides are taken from ``facts``."""
    subscription_cols = [
        name
        for name in subscriptions.columns
        if name in keys or name not in facts.columns
    ]
    return join_bucketed_table(
        facts, subscriptions.select(*subscription_cols), keys, bucketed_by
    )


def _current_bill() -> Column:
    """Build a struct with the count of an account row's current statements and the maximum of each value."""
    statements = current_statements()
    months = transform(
        statements.cycle_date, lambda cycle_date: date_format(cycle_date, "MMM yyyy")
    )
    return struct(
        size(statements).cast("bigint").alias("statement_count"),
        array_max(statements.cycle_date).alias("current_bill_cycle_date"),
        array_max(months).alias("current_bill_month_year"),
        array_max(statements.balance_due).alias("current_total_balance_due"),
    )


def join_account(
    lines: DataFrame, accounts: DataFrame, bucketed_by: Sequence[str] = ()
) -> DataFrame:
    """Add each line's ``ban``, ``market_id`` and current ``bill``. Statements are aggregated before the join."""
    account_bills = accounts.select(
        *ACCOUNT_KEY, "ban", "market_id", _current_bill().alias("bill")
    )
    return join_bucketed_table(lines, account_bills, ACCOUNT_KEY, bucketed_by)


def join_bill_cycle(lines: DataFrame, bill_cycles: DataFrame) -> DataFrame:
    """Add the bill close day for each line's cycle and market."""
    return lookup(lines, bill_cycles, CYCLE_KEY, "inner")


def join_statement(lines: DataFrame) -> DataFrame:
    """Flatten ``bill``, drop lines with no current statement, and multiply ``copies`` by the statement count."""
    billed_lines = lines.select("*", "bill.*").filter("statement_count > 0")
    return scale_multiplicity(billed_lines, col("statement_count")).drop(
        "bill", "statement_count"
    )


def keep_segment(lines: DataFrame, organizations: DataFrame) -> DataFrame:
    """Add the numeric ``fan`` and filter to small-business lines."""
    lines_with_fan = lines.withColumn("fan", whole_number("curr_fan_id"))
    return lookup(
        lines_with_fan, small_business_segment(organizations), ["fan"], "left_semi"
    )


def attach_platform(
    lines: DataFrame, organizations: DataFrame, deduplicate: bool = False
) -> DataFrame:
    """Add the web portal for each line's ``fan``. Unless deduplicating, scale ``copies`` by the match count."""
    platforms = organizations.groupBy(whole_number("fan_id").alias("fan")).agg(
        F.max("platform_handler").alias("platform_handler"),
        count("*").alias("platform_count"),
    )
    factor = lit(1) if deduplicate else coalesce("platform_count", lit(1))
    return scale_multiplicity(lookup(lines, platforms, ["fan"]), factor).drop(
        "platform_count"
    )


def small_business_lines(
    warehouse: Warehouse,
    billing_system: int,
    facts: DataFrame | None = None,
    keys: Sequence[str] = ("line_id",),
) -> DataFrame:
    """Return the lines eligible for campaigns, joined to their account and bill cycle.

    If ``facts`` is given, return those facts joined to the eligible lines on ``keys``. That join runs first,
    so only matching lines reach the other joins. Bucketed subscriptions and accounts are not shuffled.
    """
    lines = scope_billing_system(warehouse.table("subscriptions"), billing_system)
    if facts is not None:
        lines = join_subscription(
            facts, lines, keys, warehouse.bucketed_by("subscriptions")
        )
    accounts = scope_billing_system(warehouse.table("accounts"), billing_system)
    return (
        lines.transform(keep_segment, warehouse.table("organizations"))
        .transform(join_account, accounts, warehouse.bucketed_by("accounts"))
        .transform(join_bill_cycle, warehouse.table("bill_cycles"))
    )


def distinct_lines(
    warehouse: Warehouse,
    billing_system: int,
    columns: Sequence[str],
    filter_keys: DataFrame | None = None,
) -> DataFrame:
    """Return distinct ``columns`` values from :func:`small_business_lines`, optionally limited to ``filter_keys``.

    ``billed`` indicates whether the account has a current statement. Duplicates don't affect the result, so each
    side is deduplicated before the join to avoid many-to-many fan-out.
    """

    def select_distinct(df: DataFrame, *keys: str) -> DataFrame:
        return df.select(
            *(name for name in df.columns if name in (*keys, *columns))
        ).distinct()

    lines = scope_billing_system(warehouse.table("subscriptions"), billing_system)
    if filter_keys is not None:
        lines = lookup(lines, filter_keys.distinct(), filter_keys.columns, "left_semi")
    if "line_id" not in columns:
        lines = select_distinct(lines, *ACCOUNT_KEY, *CYCLE_KEY, "curr_fan_id")
    accounts = scope_billing_system(warehouse.table("accounts"), billing_system)
    flagged_accounts = accounts.withColumn("billed", size(current_statements()) > 0)
    joined_lines = (
        keep_segment(lines, warehouse.table("organizations"))
        .transform(
            lookup,
            select_distinct(flagged_accounts, *ACCOUNT_KEY, *CYCLE_KEY),
            ACCOUNT_KEY,
            "inner",
        )
        .transform(lookup, warehouse.table("bill_cycles"), CYCLE_KEY, "left_semi")
    )
    return joined_lines.select(*columns).distinct()
