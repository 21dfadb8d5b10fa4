"""Data quality checks and profiling for the source tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    datediff,
    inline,
    lit,
    size,
    spark_partition_id,
    to_date,
    trim,
    when,
)

from billherald.operators.contacts import wireless_contacts
from billherald.operators.eligibility import has_valid_promo_key, with_promo_key
from billherald.operators.lines import current_statements
from billherald.sources.warehouse import Warehouse

# Maps each source table to its business (effective) date column.
BUSINESS_DATE_COLUMNS = {
    "pending_activity": "added_date",
    "promo_transactions": "status_date",
}

# A frequent-items sketch of this size has an error below 0.05% of the total row count.
_MAX_TRACKED_ITEMS = 4096
_SKETCH_GROUPS = 256


def _count_and_flag_unmatched_keys(
    df: DataFrame, reference: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count rows per key and flag keys missing from ``reference``, aggregating both sides before the join."""
    reference_keys = reference.select(*keys).distinct().withColumn("found", lit(True))
    return (
        df.groupBy(*keys)
        .count()
        .join(reference_keys, list(keys), "left")
        .withColumn("failed", col("found").isNull())
    )


def check_source_integrity(warehouse: Warehouse) -> DataFrame:
    """Count source rows with missing references or duplicate keys that silently drop or duplicate audience rows."""
    activity, transactions, lines = map(
        warehouse.table, ("pending_activity", "promo_transactions", "subscriptions")
    )
    accounts = warehouse.table("accounts").withColumn("ban", trim("ban"))
    profiles = wireless_contacts(warehouse.table("contact_profiles")).withColumn(
        "ban", trim("ban")
    )
    line_key = ["line_id", "bill_sys_geo_id"]
    row_count = count("*").alias("count")
    is_duplicate_line = F.expr(
        "count(*) > 1 AND line_id IS NOT NULL AND bill_sys_geo_id IS NOT NULL AS failed"
    )
    is_shared_ban = F.expr("ban != '' AND min(acct_id) != max(acct_id) AS failed")
    checks = {
        "activity_without_line": _count_and_flag_unmatched_keys(
            activity, lines, line_key
        ),
        "transaction_without_line": _count_and_flag_unmatched_keys(
            transactions, lines, ["line_id", "acct_id"]
        ),
        "line_without_account": _count_and_flag_unmatched_keys(
            lines, accounts, ["acct_id", "bill_sys_geo_id"]
        ),
        "line_repeated": lines.groupBy(*line_key).agg(row_count, is_duplicate_line),
        "ban_shared": accounts.groupBy("ban").agg(row_count, is_shared_ban),
        "current_statement_not_single": accounts.groupBy(
            (size(current_statements()) != 1).alias("failed")
        ).count(),
        "account_without_profile": _count_and_flag_unmatched_keys(
            accounts, profiles, ["ban"]
        ),
    }

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("count"))), lit(0))

    totals = (
        count_rows_where(lit(True)).alias("checked_rows"),
        count_rows_where(col("failed")).alias("failed_rows"),
    )
    summaries = (
        result.agg(lit(name).alias("check_name"), *totals)
        for name, result in checks.items()
    )
    return reduce(DataFrame.union, summaries)


def late_load_profile(warehouse: Warehouse) -> DataFrame:
    """Count each table's rows by days from business date to load, with the cumulative fraction loaded."""
    lags = (
        warehouse.table(name).select(
            lit(name).alias("source_table"),
            datediff(to_date("load_ts"), date_col).alias("lag_days"),
        )
        for name, date_col in BUSINESS_DATE_COLUMNS.items()
    )
    counts = (
        reduce(DataFrame.union, lags)
        .dropna()
        .groupBy("source_table", "lag_days")
        .count()
    )
    table_window = Window.partitionBy("source_table")
    cumulative_share = F.sum("count").over(table_window.orderBy("lag_days")) / F.sum(
        "count"
    ).over(table_window)
    return counts.withColumn("loaded_share", cumulative_share).withColumnRenamed(
        "count", "row_count"
    )


def find_heavy_hitters(transactions: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Return accounts and promotions whose estimated share of all transactions is at least ``min_share``.

    Frequent-items sketches are built in a single scan, avoiding a shuffle by account or promotion. They are
    merged in two stages so that no single task has to merge every partition's sketch.
    """
    key_exprs = {
        "account": col("acct_id").cast("string"),
        "promotion": when(has_valid_promo_key(), col("promo_key")),
    }
    sketch_size = lit(_MAX_TRACKED_ITEMS)
    max_results = lit(min(int(2 / min_share), _MAX_TRACKED_ITEMS))
    partial_sketches = (
        with_promo_key(transactions)
        .groupBy(spark_partition_id() % _SKETCH_GROUPS)
        .agg(
            count("*").alias("rows"),
            *(
                call_function("approx_top_k_accumulate", expr, sketch_size).alias(kind)
                for kind, expr in key_exprs.items()
            ),
        )
    )
    # Spark cannot combine zero sketches. Grouping by a constant makes a task with no input emit no rows instead.
    merged_sketches = partial_sketches.groupBy(lit(True)).agg(
        F.sum("rows").alias("total_rows"),
        *(
            call_function("approx_top_k_combine", col(kind), sketch_size).alias(kind)
            for kind in key_exprs
        ),
    )
    estimates = (
        call_function("approx_top_k_estimate", col(kind), max_results).alias(kind)
        for kind in key_exprs
    )
    return (
        merged_sketches.select("total_rows", *estimates)
        .unpivot("total_rows", list(key_exprs), "kind", "estimates")
        .select(
            "kind",
            inline("estimates").alias("key_text", "estimated_rows"),
            "total_rows",
        )
        .filter(
            col("key_text").isNotNull()
            & (col("estimated_rows") >= min_share * col("total_rows"))
        )
    )
