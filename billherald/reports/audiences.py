"""Audience diagnostics: exclusion reasons, join fan-out and reachability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    to_date,
    trim,
    when,
)

from billherald.functions.money import as_money, total
from billherald.functions.text import normalize_code
from billherald.operators import eligibility
from billherald.operators.contacts import build_contact_lookup
from billherald.operators.eligibility import PROMOTION_KEY
from billherald.operators.lines import distinct_lines
from billherald.operators.rollup import Audience
from billherald.operators.skew import lookup, top_k
from billherald.session import materialize
from billherald.sources.warehouse import Warehouse


def _flag_matches(rows: DataFrame, keys: DataFrame, flag: str) -> DataFrame:
    """Add a boolean ``flag`` column marking rows with a match in ``keys``, which must be distinct."""
    return lookup(rows, keys.withColumn(flag, lit(True)), keys.columns).fillna(
        {flag: False}
    )


def _flag_trade_ins(
    facts: DataFrame, promotions: DataFrame, allow_blank: bool
) -> DataFrame:
    trade_ins = eligibility.trade_in_promos(promotions).filter(
        eligibility.has_valid_promo_key(allow_blank)
    )
    return _flag_matches(eligibility.with_promo_key(facts), trade_ins, "trade_in")


def credit_exclusion_reasons(warehouse: Warehouse, billing_system: int) -> DataFrame:
    """Summarize pending activity by date and first failed eligibility rule, or ``ELIGIBLE`` if all rules pass."""
    activity = (
        _flag_trade_ins(
            warehouse.table("pending_activity"),
            warehouse.table("promotions"),
            allow_blank=True,
        )
        .transform(
            _flag_matches,
            eligibility.expired_pairs(warehouse.table("promo_transactions")),
            "expired",
        )
        .transform(
            _flag_matches,
            distinct_lines(warehouse, billing_system, ["line_id"]),
            "has_line",
        )
    )
    reason = (
        when(~col("bill_sys_geo_id").eqNullSafe(billing_system), "OTHER_SYSTEM")
        .when(~col("credit_count").eqNullSafe(1), "NOT_FIRST_CREDIT")
        .when(~col("trade_in"), "NOT_TRADE_IN")
        .when(col("expired"), "EVER_EXPIRED")
        .when(~col("has_line"), "NO_ELIGIBLE_LINE")
        .otherwise("ELIGIBLE")
    )
    return activity.groupBy("added_date", reason.alias("reason")).agg(
        count("*").alias("activity_count"), total("credit_amount").alias("credit_total")
    )


def expiry_exclusion_reasons(warehouse: Warehouse, billing_system: int) -> DataFrame:
    """Count transactions by load date and first failed eligibility rule, or ``ELIGIBLE`` if all rules pass."""
    exclusion_reason = (
        when(~col("trade_in"), "NOT_TRADE_IN")
        .when(~eligibility.is_completed().eqNullSafe(True), "NOT_COMPLETED")
        .when(eligibility.is_deleted(), "DELETED")
    )
    transactions = warehouse.table("promo_transactions").withColumn(
        "load_date", to_date("load_ts")
    )
    promotions = warehouse.table("promotions")
    excluded = (
        _flag_trade_ins(transactions, promotions, allow_blank=False)
        .select("load_date", exclusion_reason.alias("reason"), lit(1).alias("rows"))
        .filter("reason IS NOT NULL")
    )

    completions = eligibility.trade_in_completions(transactions, promotions)
    latest = eligibility.latest_versions(
        completions, ["load_date"], through="acct_id", versions=count("*")
    )
    line_key = ["line_id", "acct_id"]
    is_billed = col("billed")
    lines = distinct_lines(warehouse, billing_system, [*line_key, "billed"])
    billing_status = lines.groupBy(*line_key).agg(bool_or(is_billed).alias("billed"))
    eligibility_status = (
        when(is_billed, "ELIGIBLE")
        .when(~is_billed, "NO_STATEMENT")
        .otherwise("NO_ELIGIBLE_LINE")
    )
    classified = lookup(latest, billing_status, line_key).withColumn(
        "verdict", eligibility_status
    )
    version_counts = classified.selectExpr(
        "load_date",
        "stack(2, verdict, 1L, 'OLDER_VERSION', versions - 1) AS (reason, rows)",
    )
    reason_counts = excluded.unionByName(version_counts.filter("rows > 0"))
    return reason_counts.groupBy("load_date", "reason").agg(
        F.sum("rows").alias("transaction_count")
    )


def lookup_fan_out(credits: Audience) -> DataFrame:
    """Return accounts whose credits are overcounted because of duplicate join keys in a lookup table."""
    accounts = credits.summary(true_count=count("*"), true_total=total("credit_amount"))
    return accounts.selectExpr(
        "ban",
        "current_credit_count AS reported_count",
        "true_count",
        "detail_total AS reported_total",
        "true_total",
    ).filter("reported_count > true_count")


def campaign_overlap(credits: Audience, expiries: Audience) -> DataFrame:
    """Return new credits, expiring credits and the net bill change for each account in either audience."""
    credit_summary = credits.summary().selectExpr(
        "ban", "current_credit_count", "detail_total AS starting"
    )
    expiry_summary = (
        expiries.without_contacts()
        .summary()
        .selectExpr("ban", "completed_promo_count", "detail_total AS ending")
    )
    membership = (
        when(col("ending").isNull(), "CREDITS_ONLY")
        .when(col("starting").isNull(), "EXPIRY_ONLY")
        .otherwise("BOTH")
    )
    return (
        credit_summary.filter("ban != ''")
        .join(expiry_summary.filter("ban != ''"), "ban", "full")
        .select(
            "ban",
            membership.alias("membership"),
            coalesce("current_credit_count", lit(0)).alias("credit_count"),
            coalesce("completed_promo_count", lit(0)).alias("promo_count"),
            as_money("starting").alias("new_credit_total"),
            as_money("ending").alias("expiring_total"),
            as_money(as_money("starting") - as_money("ending")).alias(
                "net_bill_change"
            ),
        )
    )


def contact_reachability(warehouse: Warehouse, billing_system: int) -> DataFrame:
    """Count small-business accounts per market that are reachable by email, SMS, both or neither."""
    market_accounts = distinct_lines(warehouse, billing_system, ["market_id", "ban"])
    accounts = (
        market_accounts.withColumn("ban", trim("ban")).filter("ban != ''").distinct()
    )
    has_email = col("email").isNotNull()
    has_phone = col("phone").isNotNull()
    return (
        lookup(
            accounts, build_contact_lookup(warehouse.table("contact_profiles")), ["ban"]
        )
        .groupBy("market_id")
        .agg(
            count("*").alias("account_count"),
            count_if(has_email & has_phone).alias("both_count"),
            count_if(has_email & ~has_phone).alias("email_only_count"),
            count_if(~has_email & has_phone).alias("sms_only_count"),
            count_if(~has_email & ~has_phone).alias("unreachable_count"),
            count_if("online_registered").alias("registered_count"),
        )
    )


def organizations_losing_credit(
    warehouse: Warehouse, billing_system: int, completions: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the top organizations per market, ranked by monthly credit lost to the given completions."""
    line_key = ["line_id", "acct_id"]
    ended_credits = materialize(
        completions.select(*line_key, "credit_amount"), "completions"
    )
    line_lookup = distinct_lines(
        warehouse,
        billing_system,
        [*line_key, "market_id", "fan"],
        ended_credits.select(*line_key),
    )
    losses = (
        lookup(ended_credits, line_lookup, line_key, "inner")
        .groupBy("market_id", "fan")
        .agg(
            count_distinct("acct_id").alias("account_count"),
            count("*").alias("promo_count"),
            total(-col("credit_amount")).alias("lost_credit"),
        )
    )
    ranked = top_k(
        losses, ["market_id"], [desc("lost_credit"), "fan"], top_n, "rank_nbr"
    )
    return ranked.select(
        "market_id", "rank_nbr", "fan", "account_count", "promo_count", "lost_credit"
    )


def withdrawn_completions(completions: DataFrame, transactions: DataFrame) -> DataFrame:
    """Return completions superseded by a deleted or reopened version of the promotion.

    Versions older than the earliest completion make up most of the table and are filtered out at the scan.
    """
    announced = materialize(
        completions.selectExpr(
            *PROMOTION_KEY, "acct_id AS announced_to", "update_ts AS announced_ts"
        ),
        "completions",
    )
    recent = transactions.filter(
        col("update_ts") > announced.agg(F.min("announced_ts")).scalar()
    )
    matched = lookup(
        eligibility.with_promo_key(recent),
        announced,
        PROMOTION_KEY,
        "inner",
        nulls_match=True,
    )
    latest = eligibility.latest_versions(
        matched.filter("update_ts > announced_ts"), within=["announced_to"]
    )
    is_reopened = ~normalize_code("status_cd").eqNullSafe(eligibility.FINISHED)
    return latest.select(
        *PROMOTION_KEY,
        col("announced_to").alias("acct_id"),
        when(eligibility.is_deleted(), "DELETED")
        .when(is_reopened, "REOPENED")
        .alias("finding"),
        col("update_ts").alias("withdrawn_ts"),
    ).filter("finding IS NOT NULL")
