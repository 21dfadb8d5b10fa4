"""Audience queries for accounts with a pending trade-in credit and accounts whose promotion has ended."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    inline,
    lit,
    size,
    to_date,
    trim,
    when,
)

from billherald.operators.contacts import attach_contacts, collapse_contacts
from billherald.operators.eligibility import (
    first_trade_in_credits,
    latest_versions,
    loaded_between,
    trade_in_completions,
    with_promo_key,
)
from billherald.operators.lines import (
    attach_platform,
    join_statement,
    scale_multiplicity,
    small_business_lines,
)
from billherald.operators.narrowing import is_large, bloom_prefilter
from billherald.operators.rollup import Audience
from billherald.session import materialize
from billherald.settings import DEFAULT_BILLING_SYSTEM
from billherald.sources.exports import write_candidates_csv
from billherald.sources.schemas import CREDIT_LAYOUT, EXPIRY_LAYOUT, CandidateLayout
from billherald.sources.tables import DayTable
from billherald.sources.warehouse import Warehouse

# Source column names mapped to candidate detail field names, where they differ.
CREDIT_DETAIL_NAMES = {"line_id": "srv_accs_id"}
PROMO_DETAIL_NAMES = {
    "line_id": "srv_accs_id",
    "promo_seq": "promo_seq_nbr",
    "status_cd": "promo_sts_cd",
    "status_reason_cd": "promo_sts_rsn_cd",
    "status_date": "promo_sts_dt",
    "effective_date": "promo_eff_dt",
    "credit_start_date": "crdt_start_dt",
    "credit_start_seq": "crdt_start_seq_nbr",
    "next_credit_date": "nxt_crdt_dt",
    "end_date": "promo_end_dt",
    "trans_ts": "trans_tstz",
    "applied_count": "applications_applied",
    "total_count": "total_applications",
    "update_ts": "promo_update_date",
    "load_ts": "promo_load_date",
}


def line_details(lines: DataFrame, layout: CandidateLayout) -> DataFrame:
    """Map the columns of matched lines to the campaign's candidate detail schema."""
    if layout == CREDIT_LAYOUT:
        return lines.withColumnsRenamed(CREDIT_DETAIL_NAMES)
    remaining = col("total_count") - col("applied_count")
    return lines.withColumn("applications_remaining", remaining).withColumnsRenamed(
        PROMO_DETAIL_NAMES
    )


def _prefilter_profiles_for_lines(
    lines: DataFrame, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    """Return the lines and a superset of the contact profiles that match their BANs.

    A single day has few accounts, so a large profile table is Bloom-filtered at scan time, before aggregation. The
    lines are materialized in that case, since both the filter and the join read them.
    """
    profiles = warehouse.table("contact_profiles")
    if not is_large(profiles):
        return lines, profiles
    materialized_lines = materialize(lines, "audience-lines")
    return materialized_lines, bloom_prefilter(
        profiles, materialized_lines, [trim("ban")]
    )


def credit_audience(
    warehouse: Warehouse,
    first: date = date.min,
    last: date = date.max,
    billing_system: int = DEFAULT_BILLING_SYSTEM,
    collapse_lookups: bool = False,
) -> Audience:
    """Return the small-business accounts whose first trade-in credit was added in the date range.

    A credit counts once for each of its account's profiles and each of its organization's rows, unless
    ``collapse_lookups`` is set.
    """
    credits = first_trade_in_credits(
        *map(warehouse.table, ("pending_activity", "promotions", "promo_transactions")),
        billing_system,
        first,
        last,
    )
    matched_lines = small_business_lines(warehouse, billing_system, credits).drop(
        "bill"
    )
    lines, profiles = _prefilter_profiles_for_lines(
        attach_platform(
            matched_lines, warehouse.table("organizations"), collapse_lookups
        ),
        warehouse,
    )
    lines = attach_contacts(lines, collapse_contacts(profiles))
    if not collapse_lookups:
        lines = scale_multiplicity(lines, coalesce("profile_count", lit(1)))
    return Audience(CREDIT_LAYOUT, line_details(lines, CREDIT_LAYOUT))


def completed_trade_ins(
    warehouse: Warehouse, first: date = date.min, last: date = date.max
) -> DataFrame:
    """Return the latest version of each completed trade-in per ``load_date`` in the date range."""
    transactions = loaded_between(warehouse.table("promo_transactions"), first, last)
    completions = trade_in_completions(transactions, warehouse.table("promotions"))
    return latest_versions(
        completions.withColumn("load_date", to_date("load_ts")), within=["load_date"]
    )


def expiry_audience(
    warehouse: Warehouse,
    first: date = date.min,
    last: date = date.max,
    billing_system: int = DEFAULT_BILLING_SYSTEM,
    collapse_lookups: bool = False,
) -> Audience:
    """Return the small-business accounts with a current bill whose final trade-in credit was loaded in the date range.

    An account appears once per padding variant of its BAN in the profiles, unless ``collapse_lookups`` is set.
    """
    completions = completed_trade_ins(warehouse, first, last)
    matched_lines = small_business_lines(
        warehouse, billing_system, completions, ["line_id", "acct_id"]
    )
    lines, profiles = _prefilter_profiles_for_lines(
        join_statement(matched_lines), warehouse
    )
    contacts = collapse_contacts(profiles, by_spelling=not collapse_lookups)
    return Audience(EXPIRY_LAYOUT, line_details(lines, EXPIRY_LAYOUT), contacts)


def export_audience(audience: Audience, output_dir: str) -> DataFrame:
    """Write an audience to ``<output_dir>/table`` as Parquet and to ``<output_dir>/csv``, and return the Parquet copy."""
    candidates = audience.nested()
    candidates.write.parquet(f"{output_dir}/table")
    exported = candidates.sparkSession.read.schema(candidates.schema).parquet(
        f"{output_dir}/table"
    )
    write_candidates_csv(exported, audience.layout, f"{output_dir}/csv")
    return exported


def backfill_credit_audiences(
    warehouse: Warehouse,
    path: str,
    first: date = date.min,
    last: date = date.max,
    billing_system: int = DEFAULT_BILLING_SYSTEM,
) -> DayTable:
    """Backfill the daily pending-credit audiences in one pass, overwriting only the partitions in the date range.

    An account has one row per day with all of its details, and ``line_count`` counts its distinct lines.
    """
    audience = credit_audience(warehouse, first, last, billing_system).by("added_date")
    line_count = size(array_distinct("credit_details.srv_accs_id")).cast("bigint")
    table = DayTable(warehouse.spark, path, "added_date")
    table.replace(
        audience.nested(with_total=True).withColumn("line_count", line_count),
        first,
        last,
    )
    return table


def backfill_expiry_audiences(
    warehouse: Warehouse,
    path: str,
    first: date = date.min,
    last: date = date.max,
    billing_system: int = DEFAULT_BILLING_SYSTEM,
) -> DayTable:
    """Backfill the daily promotion-expiry audiences without contacts, overwriting only the partitions in the date range."""
    audience = (
        expiry_audience(warehouse, first, last, billing_system)
        .without_contacts()
        .by("load_date")
    )
    table = DayTable(warehouse.spark, path, "load_date")
    table.replace(audience.nested(with_total=True), first, last)
    return table


def count_repeated_announcements(backfilled: DataFrame) -> DataFrame:
    """Count the details already announced on an earlier day, per day and account of the expiry backfill."""
    account_columns = [
        "load_date",
        "ban",
        "completed_promo_count",
        "current_total_balance_due",
        "detail_total",
    ]
    promotion_keys = ["srv_accs_id", "promo_key", "promo_seq_nbr"]
    # Zipping only these three nested fields lets the scan prune the other eighteen.
    detail_fields = (
        col(f"promo_details.{name}").alias(name)
        for name in ("srv_accs_id", "promo_id", "promo_seq_nbr")
    )
    details = with_promo_key(
        backfilled.select(*account_columns, inline(arrays_zip(*detail_fields)))
    )
    # After this aggregation, a promotion has at most one row per day.
    daily_counts = details.groupBy(*account_columns, *promotion_keys).count()
    first_load_date = F.min("load_date").over(
        Window.partitionBy("ban", *promotion_keys)
    )
    return (
        daily_counts.withColumn(
            "repeats",
            when(col("load_date") > first_load_date, col("count")).otherwise(0),
        )
        .groupBy(*account_columns)
        .agg(F.sum("repeats").alias("repeat_count"))
        .withColumnRenamed("detail_total", "expiring_total")
    )
