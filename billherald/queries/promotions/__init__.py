"""Queries for source feeds, promotion state and the impact of promotions on bills."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from billherald.operators import bills, promotions
from billherald.operators.eligibility import PROMOTION_KEY
from billherald.plans.staging import PromotionState, stage_slice
from billherald.queries.example import RUN
from billherald.reports import bills as bill_reports
from billherald.reports import sources as source_reports
from billherald.session import scratch_folder
from billherald.sources.tables import DayTable
from billherald.sources.warehouse import Warehouse

OVERLAPPING_SLICES = (
    (date(2026, 8, 1), date(2026, 9, 1)),
    (date(2026, 8, 25), date(2026, 9, 5)),
)


def _bill_changes(warehouse: Warehouse) -> DataFrame:
    completions = bills.finished_trade_ins(
        warehouse.table("promo_transactions"), warehouse.table("promotions")
    )
    return bills.bill_changes(
        bills.account_bills(warehouse.table("accounts"), RUN.billing_system),
        completions,
    )


def extract_source_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage transactions for two overlapping load date ranges and read them back."""
    staging_table = DayTable(
        spark, scratch_folder(spark, "staged-transactions"), "load_date"
    )
    for start, end in OVERLAPPING_SLICES:
        stage_slice(Warehouse(spark, data_dir), staging_table, start, end)
    return staging_table.read().select(
        "load_date",
        "line_id",
        "acct_id",
        "promo_id",
        "promo_seq",
        "status_cd",
        "credit_amount",
        "end_date",
        "trans_ts",
        "load_ts",
    )


def source_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source rows with missing references or duplicate keys that silently drop or duplicate audience rows."""
    return source_reports.check_source_integrity(Warehouse(spark, data_dir))


def late_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile source load delays to show how much late-arriving data a single-day audience misses."""
    return source_reports.late_load_profile(Warehouse(spark, data_dir))


def merge_promotion_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge transactions in monthly batches and return the current state of each promotion."""
    state = PromotionState(spark, scratch_folder(spark, "promotion-state"))
    state.merge_by_month(Warehouse(spark, data_dir).table("promo_transactions"))
    return state.read().select(
        *PROMOTION_KEY,
        "acct_id",
        "status",
        "applied_count",
        "total_count",
        "credit_amount",
        "next_credit_date",
        "update_ts",
    )


def promotion_status_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each promotion's status history as date ranges."""
    return promotions.status_periods(
        Warehouse(spark, data_dir).table("promo_transactions")
    )


def upcoming_promotion_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts with active trade-ins whose final credit is due within the next three bills."""
    return promotions.upcoming_expiry(
        *map(Warehouse(spark, data_dir).table, ("promo_transactions", "promotions"))
    )


def explain_bill_increases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sharp bill increases and the amount of each attributable to completed trade-ins."""
    return bill_reports.sharp_increases(_bill_changes(Warehouse(spark, data_dir)))


def bill_estimate_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the next-bill estimates sent to customers with the actual bills."""
    return bill_reports.estimate_accuracy(_bill_changes(Warehouse(spark, data_dir)))
