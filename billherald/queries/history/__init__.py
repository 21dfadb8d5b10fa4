"""Storage, privacy and audit queries for the contact history and delivery responses."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from billherald.operators import privacy, suppression, work
from billherald.operators.linking import find_linked_accounts
from billherald.plans.campaigns import STANDARD_CAMPAIGNS
from billherald.plans.maintenance import rekey_history
from billherald.queries.example import HASH_KEY, NEXT_HASH_KEY, RUN, new_history_table
from billherald.reports import contacts as contact_reports
from billherald.reports import messages as message_reports
from billherald.session import materialize, scratch_folder
from billherald.settings import PENDING_CREDITS
from billherald.sources.tables import LoadTable
from billherald.sources.warehouse import Warehouse

SECOND_LOAD_FROM = datetime(2026, 8, 1, tzinfo=timezone.utc)
COMPARED_WINDOWS = (7, 14, 30, 60, 90)
ROTATION_ID = "rotation-1"


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).table("contact_history")


def _attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).table("delivery_attempts")


def _write_and_read_back(rows: DataFrame, table_name: str) -> DataFrame:
    """Write rows to a new table and return them as stored."""
    return LoadTable(
        rows.sparkSession, scratch_folder(rows.sparkSession, table_name)
    ).append(RUN.run_id, rows)


def flag_suppressed_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag items whose account was contacted by the same campaign within the suppression window before enqueue time."""
    items = privacy.with_ban_hash(
        Warehouse(spark, data_dir).table("work_items"), HASH_KEY
    )
    window_days = suppression.window_days(
        {c.campaign_id: c.settings.suppression_window_days for c in STANDARD_CAMPAIGNS}
    )
    flagged = suppression.flag_suppressed(
        items, _read_history(spark, data_dir), window_days
    )
    return flagged.select(
        "message_seq", "ban_hash", "suppressed", "last_contact_ts", "reason"
    )


def suppression_window_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how many work items each campaign would suppress under different window lengths."""
    deduplicated = work.dedupe_work(Warehouse(spark, data_dir).table("work_items"))
    items = privacy.with_ban_hash(
        deduplicated.filter(col("campaign_id").isin(*work.STANDARD_ROUTES)), HASH_KEY
    )
    lookup_keys = materialize(
        items.select(*suppression.SUPPRESSION_KEY, "enqueued_ts"), "first-items"
    )
    return contact_reports.compare_windows(
        lookup_keys, _read_history(spark, data_dir), COMPARED_WINDOWS
    )


def suppression_breach_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pending-credit contacts made while the account was still within its suppression window."""
    return contact_reports.suppression_violations(
        _read_history(spark, data_dir), PENDING_CREDITS
    )


def contact_frequency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each account's contact frequency across campaigns and its peak week."""
    return contact_reports.contact_frequency(_read_history(spark, data_dir))


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share an email or phone, to support customer-level suppression."""
    return find_linked_accounts(Warehouse(spark, data_dir).table("contact_profiles"))


def relational_history_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the contact history into a database and query it for accounts within their suppression window."""
    history_table = new_history_table(spark)
    history_table.append(_read_history(spark, data_dir))
    return suppression.latest_contact(
        history_table.recent_contacts(RUN.now), contact_count=count("*")
    ).select(
        *suppression.SUPPRESSION_KEY,
        "contact_count",
        col("contact_ts").alias("last_contact_ts"),
        suppression.suppression_reason("reason_code").alias("reason"),
    )


def reconcile_history_with_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages whose contact history does not match the delivery responses."""
    return message_reports.reconcile_contact_history(
        _read_history(spark, data_dir), _attempts(spark, data_dir)
    )


def half_delivered_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find work items delivered on only one channel, so that only the undelivered channel is retried."""
    return message_reports.find_partial_deliveries(_attempts(spark, data_dir))


def pseudonymize_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write lines keyed by account hash, with masked account and phone numbers."""
    tables = map(Warehouse(spark, data_dir).table, ("subscriptions", "accounts"))
    return _write_and_read_back(
        privacy.pseudonymize_accounts(*tables, HASH_KEY), "pseudonymous-lines"
    )


def scrub_contact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the contact history so that transaction IDs no longer expose account numbers."""
    scrubbed = _write_and_read_back(
        privacy.scrub_history(_read_history(spark, data_dir), HASH_KEY),
        "scrubbed-history",
    )
    return scrubbed.drop("channel_type", "reason_code", "created_ts")
