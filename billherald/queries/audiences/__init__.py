"""Audience selection queries and reports that explain which accounts were selected."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from billherald.operators import contacts, eligibility, lines
from billherald.operators.eligibility import PROMOTION_KEY
from billherald.plans import audiences
from billherald.plans.campaigns import CREDIT_CAMPAIGN, EXPIRY_CAMPAIGN
from billherald.queries.example import RUN
from billherald.reports import audiences as reports
from billherald.session import scratch_folder
from billherald.sources.warehouse import Warehouse, bucket_tables


def pending_credit_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return small-business accounts whose first trade-in credit was added on the activity date, and export them as CSV."""
    audience = CREDIT_CAMPAIGN.candidates(Warehouse(spark, data_dir), RUN)
    return audiences.export_audience(audience, scratch_folder(spark, "credit-audience"))


def promotion_expiry_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return small-business accounts with a final trade-in credit on the run's load date, and export them as CSV."""
    audience = EXPIRY_CAMPAIGN.candidates(Warehouse(spark, data_dir), RUN)
    return audiences.export_audience(audience, scratch_folder(spark, "expiry-audience"))


def expiry_audience_from_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy subscriptions and accounts into bucketed tables and select the expiry audience without shuffling them."""
    namespace = f"billing_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    warehouse = bucket_tables(
        Warehouse(spark, data_dir),
        namespace,
        scratch_folder(spark, "buckets"),
        num_buckets,
    )
    return EXPIRY_CAMPAIGN.candidates(warehouse, RUN).nested()


def small_business_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines eligible for campaigns, with their account and bill cycle."""
    return lines.small_business_lines(
        Warehouse(spark, data_dir), RUN.billing_system
    ).select(
        "line_id",
        "acct_id",
        "ban",
        "phone_number",
        "curr_fan_id",
        "market_id",
        "bill_cycle_id",
        "bill_close_day",
    )


def first_trade_in_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first trade-in credits for the activity date, excluding (line, promotion) pairs that have ever expired."""
    tables = map(
        Warehouse(spark, data_dir).table,
        ("pending_activity", "promotions", "promo_transactions"),
    )
    credits = eligibility.first_trade_in_credits(
        *tables, RUN.billing_system, RUN.activity_date, RUN.activity_date
    )
    return credits.select(
        "line_id",
        "activity_seq",
        "promo_id",
        "credit_amount",
        "effective_date",
        "added_date",
    )


def completed_trade_in_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each trade-in whose final credit was loaded on the run's load date."""
    return audiences.completed_trade_ins(
        Warehouse(spark, data_dir), RUN.load_date, RUN.load_date
    ).select(
        *PROMOTION_KEY,
        "acct_id",
        "promo_id",
        "phone_number",
        "status_date",
        "credit_amount",
        "total_count",
        "trans_ts",
        "update_ts",
        "load_ts",
    )


def account_contact_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one resolved email, phone and first name per account."""
    return contacts.build_contact_lookup(
        Warehouse(spark, data_dir).table("contact_profiles")
    )


def credit_audience_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the pending-credit audience for every day, e.g. after missed scheduled runs."""
    table = audiences.backfill_credit_audiences(
        Warehouse(spark, data_dir), scratch_folder(spark, "credit-backfill")
    )
    accounts = table.read().withColumnRenamed("detail_total", "credit_total")
    return accounts.select(
        "added_date",
        "ban",
        "acct_id",
        "current_credit_count",
        "line_count",
        "credit_total",
        "bill_close_day",
        "cg_email",
    )


def expiry_audience_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the expiry audience for every day and count completions duplicated by reloads."""
    table = audiences.backfill_expiry_audiences(
        Warehouse(spark, data_dir), scratch_folder(spark, "expiry-backfill")
    )
    return audiences.count_repeated_announcements(table.read())


def lookup_inflation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose pending credits are overstated by join fan-out from profile or platform rows."""
    return reports.lookup_fan_out(
        CREDIT_CAMPAIGN.candidates(Warehouse(spark, data_dir), RUN)
    )


def credit_exclusion_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pending activity excluded by each audience rule, per day."""
    return reports.credit_exclusion_reasons(
        Warehouse(spark, data_dir), RUN.billing_system
    )


def expiry_exclusion_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the promotion transactions excluded by each audience rule, per load date."""
    return reports.expiry_exclusion_reasons(
        Warehouse(spark, data_dir), RUN.billing_system
    )


def withdrawn_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find promotions announced as completed whose latest version is deleted or reopened."""
    transactions = Warehouse(spark, data_dir).table("promo_transactions")
    return reports.withdrawn_completions(
        completed_trade_in_promotions(spark, data_dir), transactions
    )


def campaign_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which accounts are in the pending-credit audience, the expiry audience or both."""
    warehouse = Warehouse(spark, data_dir)
    credit_audience = CREDIT_CAMPAIGN.candidates(warehouse, RUN)
    expiry_audience = EXPIRY_CAMPAIGN.candidates(warehouse, RUN)
    return reports.campaign_overlap(credit_audience, expiry_audience)


def contact_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the small-business accounts reachable on each channel, per market."""
    return reports.contact_reachability(Warehouse(spark, data_dir), RUN.billing_system)


def top_organizations_losing_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten organizations per market by monthly credit lost on the run's load date."""
    completions = completed_trade_in_promotions(spark, data_dir)
    return reports.organizations_losing_credit(
        Warehouse(spark, data_dir), RUN.billing_system, completions
    )
