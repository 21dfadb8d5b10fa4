"""Stage promotion transactions and maintain their current state."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_format, lit, to_date

from billherald.operators.eligibility import latest_versions, with_promo_key
from billherald.operators.promotions import live_promotions, versioning_error
from billherald.session import run_concurrently, materialize, scratch_scope
from billherald.sources.schemas import TABLES, to_ddl
from billherald.sources.tables import DayTable, KeyedTable, LoadTable, bucket_for_key
from billherald.sources.warehouse import Warehouse, query_warehouse

TRANSACTION_SLICE_QUERY = (
    "SELECT * FROM {promo_transactions} WHERE load_ts >= :start AND load_ts < :end"
)

STATE_SCHEMA = to_ddl({**TABLES["promo_transactions"], "promo_key": "string"})
# Sorts after every yyyy-MM value.
UNDATED_LOAD = "undated"


def stage_slice(
    warehouse: Warehouse,
    target: DayTable,
    start: date,
    end: date,
    query: str = TRANSACTION_SLICE_QUERY,
) -> None:
    """Stage rows loaded from ``start`` (inclusive) to ``end`` (exclusive), overwriting days already staged in that range."""
    transactions = query_warehouse(warehouse, query, {"start": start, "end": end})
    target.replace(
        transactions.withColumn(target.day_column, to_date("load_ts")),
        start,
        end - timedelta(days=1),
    )


class PromotionState:
    """The latest version of each promotion on each line.

    A deleted promotion is retained as a tombstone so that a late-arriving older version
    cannot restore it. :meth:`read` filters out tombstones.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        line_bucket = bucket_for_key("line_id")
        self.versions = KeyedTable(
            spark,
            f"{folder}/versions",
            latest_versions,
            STATE_SCHEMA,
            partition=line_bucket,
        )
        self.rejects = LoadTable(spark, f"{folder}/rejects")

    def merge(
        self,
        load_id: str,
        transactions: DataFrame,
        overlapping_loads: Sequence[str] = (),
    ) -> None:
        """Apply promotion upserts and deletes, writing rows that cannot be versioned to the rejects table.

        Rows already rejected by the earlier loads in ``overlapping_loads`` are not written again.
        """
        validated = with_promo_key(transactions).withColumn(
            "problem", versioning_error()
        )
        rejected = validated.filter("problem IS NOT NULL")
        if overlapping_loads:
            rejected = rejected.exceptAll(
                self.rejects.read(overlapping_loads).select(*rejected.columns)
            )
        run_concurrently(
            self.spark,
            partial(self.rejects.append, load_id, rejected),
            partial(self.versions.merge, load_id, validated.filter("problem IS NULL")),
        )

    def merge_by_month(self, transactions: DataFrame) -> None:
        """Merge an append-only history, one load per month of ``load_ts``.

        Each load ID combines the month and its row count, so a completed month is skipped until it has new rows.
        """
        reject_loads = self.rejects.loads()
        completed_loads = set(self.versions.loads()) & set(reject_loads)
        load_month = coalesce(
            date_format(to_date("load_ts"), "yyyy-MM"), lit(UNDATED_LOAD)
        )
        with_month = transactions.withColumn("load_month", load_month)
        load_ids = {
            month: f"{month}:{row_count}"
            for month, row_count in sorted(
                with_month.groupBy("load_month").count().collect()
            )
        }
        pending_months = [
            month
            for month, load_id in load_ids.items()
            if load_id not in completed_loads
        ]
        with scratch_scope(self.spark):
            # Partition by month once so that each load scans only its own partition.
            partitioned = materialize(
                with_month.filter(col("load_month").isin(pending_months)),
                "months",
                partition_by="load_month",
            )
            for month in pending_months:
                overlapping_loads = [
                    load_id
                    for load_id in reject_loads
                    if load_id.startswith(f"{month}:")
                ]
                self.merge(
                    load_ids[month],
                    partitioned.filter(col("load_month") == month).drop("load_month"),
                    overlapping_loads,
                )
        self.versions.snapshot()

    def read(self) -> DataFrame:
        return live_promotions(self.versions.read())
