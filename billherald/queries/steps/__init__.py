"""Individual pipeline steps run on full tables, for debugging dropped or duplicated rows."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from billherald.operators import contacts, delivery, eligibility, lines, suppression
from billherald.operators.rollup import Audience
from billherald.plans.campaigns import CREDIT_CAMPAIGN, EXPIRY_CAMPAIGN
from billherald.queries.example import RUN
from billherald.sources.warehouse import Warehouse


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [Warehouse(spark, data_dir).table(name) for name in names]


def _lines_with_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return lines.join_account(
        scope_billing_system(spark, data_dir),
        *_read_tables(spark, data_dir, "accounts"),
    )


def _account_summary(audience: Audience) -> DataFrame:
    return audience.summary().select(*audience.layout.fields, "detail_total")


def small_business_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the identifiers of organizations in the small-business segment."""
    return lines.small_business_segment(*_read_tables(spark, data_dir, "organizations"))


def scope_billing_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscriptions in the run's billing system."""
    return eligibility.scope_billing_system(
        *_read_tables(spark, data_dir, "subscriptions"), RUN.billing_system
    )


def current_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per account statement flagged as current."""
    accounts = Warehouse(spark, data_dir).table("accounts")
    return accounts.select(
        "acct_id", "bill_sys_geo_id", inline(lines.current_statements())
    ).drop("current_ind")


def wireless_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wireless contact profiles eligible for campaigns."""
    return contacts.wireless_contacts(
        *_read_tables(spark, data_dir, "contact_profiles")
    )


def collapse_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate contact profiles into one row per raw (unnormalized) BAN."""
    return contacts.collapse_contacts(
        *_read_tables(spark, data_dir, "contact_profiles"), by_spelling=True
    )


def valid_promo_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending activity with a valid promotion ID, allowing blanks."""
    return eligibility.valid_promo_ids(
        *_read_tables(spark, data_dir, "pending_activity"), allow_blank=True
    )


def first_credits_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first credits added on the run's activity date."""
    activity_date = RUN.activity_date
    return eligibility.first_credits_on(
        *_read_tables(spark, data_dir, "pending_activity"), activity_date, activity_date
    )


def keep_trade_ins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending activity for trade-in promotions."""
    return eligibility.keep_trade_ins(
        *_read_tables(spark, data_dir, "pending_activity", "promotions"),
        allow_blank=True,
    )


def drop_ever_expired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trade-in activity whose promotion has never expired on the same line."""
    transactions = _read_tables(spark, data_dir, "promo_transactions")
    return eligibility.drop_ever_expired(keep_trade_ins(spark, data_dir), *transactions)


def loaded_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions loaded on the run's load date."""
    return eligibility.loaded_between(
        *_read_tables(spark, data_dir, "promo_transactions"),
        RUN.load_date,
        RUN.load_date,
    )


def completed_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that apply a promotion's final credit."""
    return eligibility.completed_promotions(
        *_read_tables(spark, data_dir, "promo_transactions")
    )


def drop_soft_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that are not soft-deleted."""
    return eligibility.drop_soft_deleted(
        *_read_tables(spark, data_dir, "promo_transactions")
    )


def latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each promotion per line, including soft-deleted records."""
    versions = eligibility.with_promo_key(
        *_read_tables(spark, data_dir, "promo_transactions")
    )
    return eligibility.latest_versions(versions).select(*versions.columns)


def join_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join pending activity to subscriptions by line and billing system."""
    tables = _read_tables(spark, data_dir, "pending_activity", "subscriptions")
    return lines.join_subscription(*tables, ["line_id", "bill_sys_geo_id"])


def join_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each line with its account's BAN and market."""
    return _lines_with_accounts(spark, data_dir).drop("bill")


def join_bill_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each line with its bill cycle's closing day."""
    return lines.join_bill_cycle(
        join_account(spark, data_dir), *_read_tables(spark, data_dir, "bill_cycles")
    )


def join_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each line with its account's current bill and the fan-out count from its current statements."""
    return lines.join_statement(_lines_with_accounts(spark, data_dir))


def attach_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each line to its account's contacts, producing one row per raw BAN variant in the profiles."""
    return contacts.attach_contacts(
        join_account(spark, data_dir), collapse_contacts(spark, data_dir)
    )


def keep_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return subscriptions in the small-business segment."""
    return lines.keep_segment(
        *_read_tables(spark, data_dir, "subscriptions", "organizations")
    )


def attach_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich small-business subscriptions with their web portal and the fan-out count from that lookup."""
    return lines.attach_platform(
        keep_segment(spark, data_dir), *_read_tables(spark, data_dir, "organizations")
    )


def line_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run's line-level pending credits before the account rollup."""
    audience = CREDIT_CAMPAIGN.candidates(Warehouse(spark, data_dir), RUN)
    return audience.lines.select("ban", *audience.layout.detail_fields, "copies")


def credit_account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the pending-credit audience by account, counting each credit once regardless of join fan-out."""
    return _account_summary(
        CREDIT_CAMPAIGN.candidates(
            Warehouse(spark, data_dir), replace(RUN, collapse_lookups=True)
        )
    )


def promo_account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the promotion-expiry audience by account."""
    return _account_summary(EXPIRY_CAMPAIGN.candidates(Warehouse(spark, data_dir), RUN))


def nest_credit_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each account's pending credits into a sorted array."""
    return (
        CREDIT_CAMPAIGN.candidates(Warehouse(spark, data_dir), RUN)
        .nested()
        .select("ban", "credit_details")
    )


def nest_promo_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each account's completed promotions into a sorted array."""
    audience = EXPIRY_CAMPAIGN.candidates(
        Warehouse(spark, data_dir), RUN
    ).without_contacts()
    return audience.nested().select("ban", "promo_details")


def latest_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest contact per campaign and account in the suppression window ending at the run time."""
    recent_contacts = suppression.recent_contacts(
        *_read_tables(spark, data_dir, "contact_history"), RUN.now
    )
    return suppression.latest_contact(recent_contacts)


def classify_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each delivery response as a success, permanent failure or transient failure."""
    return delivery.classify_deliveries(
        *_read_tables(spark, data_dir, "delivery_attempts")
    )
