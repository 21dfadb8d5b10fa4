"""Streaming jobs that incrementally maintain a table from a feed.

Each batch is reduced to one partial aggregate per key. Partial aggregates are merged with sum, min and max, so
results do not depend on arrival order or batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from billherald.functions.money import total
from billherald.functions.times import add_days
from billherald.operators import eligibility
from billherald.operators.lines import distinct_lines
from billherald.operators.narrowing import bloom_prefilter
from billherald.operators.skew import lookup
from billherald.operators.suppression import (
    filter_contacted,
    latest_contact,
    suppression_reason,
)
from billherald.session import materialize, scratch_scope
from billherald.settings import DEFAULT_BILLING_SYSTEM, DEFAULT_WINDOW_DAYS
from billherald.sources.tables import (
    RUN_BUCKETS,
    KeyedTable,
    TieredTable,
    bucket_for_key,
)
from billherald.sources.warehouse import Warehouse
from billherald.streaming.job import BatchSink, StreamJob

EXPIRATION_SCHEMA = (
    "line_id bigint, promo_key string, first_status_date date, version_count bigint"
)


class LatestContacts(StreamJob):
    """Tracks the latest contact and its suppression expiry per campaign and account, from the history feed."""

    def __init__(
        self, spark: SparkSession, folder: str, window_days: int = DEFAULT_WINDOW_DAYS
    ):
        super().__init__(spark, folder)
        self.window_days = window_days
        self.contacts = TieredTable(
            spark, f"{folder}/contacts/changes", "ban_hash", latest_contact
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_contacted(stream).drop("transaction_id", "created_ts")

    def apply(self, load_id: str, batch: DataFrame) -> None:
        self.contacts.merge(load_id, batch)
        self.contacts.tidy_if_due()

    def result(self) -> DataFrame:
        return self.contacts.read().withColumns(
            {
                "reason": suppression_reason("reason_code"),
                "suppressed_until": add_days("contact_ts", self.window_days),
            }
        )


def _combine_expirations(rows: DataFrame) -> DataFrame:
    return rows.groupBy("line_id", "promo_key").agg(
        F.min("first_status_date").alias("first_status_date"),
        F.sum("version_count").alias("version_count"),
    )


class ExpiredPromotions(StreamJob):
    """Tracks expired promotions per line from the transaction feed. Later versions never reverse an expiration."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.pairs = TieredTable(
            spark,
            f"{folder}/pairs/changes",
            "line_id",
            _combine_expirations,
            EXPIRATION_SCHEMA,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        expired = eligibility.with_promo_key(eligibility.expirations(stream))
        return expired.filter(
            "line_id IS NOT NULL AND promo_key IS NOT NULL"
        ).selectExpr(
            "line_id",
            "promo_key",
            "status_date AS first_status_date",
            "1 AS version_count",
        )

    def apply(self, load_id: str, batch: DataFrame) -> None:
        self.pairs.merge(load_id, batch)
        self.pairs.tidy_if_due()

    def on_lines(self, lines: DataFrame) -> DataFrame:
        """Return the expired pairs for ``lines``. The Bloom filter avoids a shuffle but allows rare false positives."""
        return bloom_prefilter(self.pairs.read_changes(), lines, ["line_id"]).select(
            "line_id", "promo_key"
        )

    def result(self) -> DataFrame:
        return self.pairs.read()


def _aggregate_credits(
    rows: DataFrame, keys: tuple[str, ...] = ("added_date", "ban")
) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("credit_count").alias("credit_count"),
        total("credit_total").alias("credit_total"),
        F.max("last_load_ts").alias("last_load_ts"),
    )


class FirstCredits(StreamJob):
    """Aggregates first trade-in credits per day and account from the activity feed, including late-arriving loads.

    Expired promotions are snapshotted at each startup so that batches do not scan their full history. If the
    transactions table is append-only, set ``follow_expirations`` to stream it as well. Each batch then sees the
    expirations that arrived before it, and a restart reads only new transactions. Credits that have already been
    counted are never retracted.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        folder: str,
        billing_system: int = DEFAULT_BILLING_SYSTEM,
        follow_expirations: bool = False,
    ):
        super().__init__(warehouse.spark, folder)
        self.warehouse = warehouse
        self.billing_system = billing_system
        date_bucket = bucket_for_key("added_date", RUN_BUCKETS)
        self.accounts = KeyedTable(
            self.spark, f"{folder}/accounts", _aggregate_credits, partition=date_bucket
        )
        self.expirations = (
            ExpiredPromotions(self.spark, f"{folder}/expired")
            if follow_expirations
            else None
        )
        self._expired_at_start: DataFrame | None = None

    def _start(
        self, stream: DataFrame, interval: str | None, sink: BatchSink
    ) -> StreamingQuery:
        if not self.expirations:
            transactions = self.warehouse.table("promo_transactions")
            self._expired_at_start = materialize(
                eligibility.expired_pairs(transactions), "expired"
            )
        return super()._start(stream, interval, sink)

    def _expired(self, batch: DataFrame) -> DataFrame:
        if not self.expirations:
            return self._expired_at_start
        self.expirations.drain(self.warehouse.stream("promo_transactions"))
        return self.expirations.on_lines(batch)

    def drain(self, stream: DataFrame) -> DataFrame:
        with scratch_scope(self.spark):
            return super().drain(stream)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return eligibility.first_credits_on(
            eligibility.scope_billing_system(stream, self.billing_system)
        ).selectExpr(
            "added_date",
            "line_id",
            "promo_id",
            "1 AS credit_count",
            "credit_amount AS credit_total",
            "load_ts AS last_load_ts",
        )

    def apply(self, load_id: str, batch: DataFrame) -> None:
        trade_ins = eligibility.keep_trade_ins(
            batch, self.warehouse.table("promotions"), allow_blank=True
        )
        credits = eligibility.drop_expired_pairs(trade_ins, self._expired(batch))
        line_accounts = distinct_lines(
            self.warehouse,
            self.billing_system,
            ["line_id", "ban"],
            batch.select("line_id"),
        )
        credits_by_line = _aggregate_credits(credits, ("added_date", "line_id"))
        self.accounts.merge(
            load_id,
            lookup(
                credits_by_line, line_accounts.filter("ban != ''"), ["line_id"], "inner"
            ),
        )
        self.accounts.remove_superseded()

    def result(self) -> DataFrame:
        return self.accounts.read()


def _combine_completions(rows: DataFrame) -> DataFrame:
    return eligibility.latest_versions(
        rows,
        through="credit_amount",
        first_load_ts=F.min("first_load_ts"),
        version_count=F.sum("version_count"),
    )


class CompletedPromotions(StreamJob):
    """Tracks completed trade-in promotions from the transaction feed, deduplicating reloads and corrections."""

    def __init__(self, warehouse: Warehouse, folder: str):
        super().__init__(warehouse.spark, folder)
        self.warehouse = warehouse
        self.completions = TieredTable(
            self.spark, f"{folder}/completions/changes", "line_id", _combine_completions
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return eligibility.drop_soft_deleted(
            eligibility.completed_promotions(stream.filter("load_ts IS NOT NULL"))
        )

    def apply(self, load_id: str, batch: DataFrame) -> None:
        versions = eligibility.keep_trade_ins(batch, self.warehouse.table("promotions"))
        updates = versions.withColumns(
            {"first_load_ts": col("load_ts"), "version_count": lit(1)}
        )
        self.completions.merge(load_id, updates)
        self.completions.tidy_if_due()

    def result(self) -> DataFrame:
        return self.completions.read()
