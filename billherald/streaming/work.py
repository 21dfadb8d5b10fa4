"""Streaming jobs that consume the work queue. Batches arrive in queue order; rows within a batch are unordered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, max_by

from billherald.functions.text import stripped
from billherald.operators.privacy import with_ban_hash
from billherald.operators.releasing import (
    MAX_RELEASE_CANDIDATES,
    is_placeholder,
    stream_releases,
)
from billherald.operators.skew import lookup
from billherald.operators.suppression import compute_releases, with_blocker, with_turn
from billherald.operators.work import dedupe_work, filter_readable_items, with_key_run
from billherald.plans.processing import Processor
from billherald.plans.queue import WorkQueue
from billherald.session import materialize
from billherald.settings import DEFAULT_WINDOW_DAYS
from billherald.sources.schemas import TABLES, to_ddl
from billherald.sources.tables import LoadTable, TieredTable
from billherald.streaming.job import ROCKSDB_STATE, StreamJob


class ProcessWork(StreamJob):
    """Routes, suppresses, sends and records work items as they arrive.

    The input stream contains work items, or encrypted ``queue`` rows if a queue is given. After the store is
    compacted, the job deletes the superseded loads it has written since startup.
    """

    def __init__(self, processor: Processor, queue: WorkQueue | None = None):
        super().__init__(processor.store.spark, processor.store.folder)
        self.processor = processor
        self.queue = queue

    def apply(self, load_id: str, batch: DataFrame) -> None:
        if self.queue:
            self._decrypt_and_process(load_id, batch)
        else:
            self.processor.process(load_id, batch)
        self.processor.store.remove_superseded()

    def _decrypt_and_process(self, load_id: str, batch: DataFrame) -> None:
        # Several steps read the batch, so cache it to avoid repeated decryption.
        decrypted = self.queue.decrypt(batch).persist()
        try:
            self.queue.set_aside(load_id, decrypted)
            self.processor.process(load_id, filter_readable_items(decrypted))
        finally:
            decrypted.unpersist()

    def result(self) -> DataFrame:
        return self.processor.store.outcomes.read()


class DedupeWork(StreamJob):
    """Deduplicates by idempotency key, keeping the first item no matter how late a duplicate arrives.

    The output table doubles as the set of seen keys, so the two stay consistent across restarts.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = to_ddl({**TABLES["work_items"], "key_run": "string"})
        self.first_items = LoadTable(spark, f"{folder}/first_items", schema)

    def apply(self, load_id: str, batch: DataFrame) -> None:
        seen = self.first_items.read() if self.first_items.has_loads() else None
        self.first_items.append(load_id, with_key_run(dedupe_work(batch, seen)))
        self.first_items.tidy_if_due()

    def result(self) -> DataFrame:
        return self.first_items.read().drop("key_run")


def dedupe_within(stream: DataFrame, delay: str) -> DataFrame:
    """Deduplicate with a watermark. Cheaper than :class:`DedupeWork` when duplicates arrive within ``delay``.

    State is bounded, but items older than the watermark are dropped and duplicates beyond ``delay`` pass through.
    """
    return stream.withWatermark("enqueued_ts", delay).dropDuplicatesWithinWatermark(
        ["idempotency_key"]
    )


def _get_latest_releases(releases: DataFrame) -> DataFrame:
    return releases.groupBy("account").agg(max_by("turn", "turn.until").alias("turn"))


class SuppressWork(StreamJob):
    """Releases at most one item per campaign and account per window, ignoring manual runs and items without a BAN.

    Each account's latest release is stored in RocksDB with no TTL, so a batch only touches the state of its own
    accounts and late items are never dropped. The items themselves bypass the stateful operator and are joined to
    their account's releases, which lets a skewed account be split across tasks.

    The stateful task receives at most ``max_contenders`` items per account from each upstream task. If that is ever
    too few to determine an account's releases, the account permanently falls back to a distributed computation and
    is tracked in the small ``busy_releases`` table. Both paths produce the same decisions.
    """

    settings = ROCKSDB_STATE

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        hash_key: bytes,
        window_days: int = DEFAULT_WINDOW_DAYS,
        max_contenders: int = MAX_RELEASE_CANDIDATES,
    ):
        if max_contenders < 1:
            raise ValueError("The state has to see at least one item of an account")
        super().__init__(spark, folder)
        self.window_days = window_days
        self.max_contenders = max_contenders
        self.decisions = LoadTable(spark, f"{folder}/decisions")
        self.busy_releases = TieredTable(
            spark, f"{folder}/busy_releases", "account", _get_latest_releases
        )
        self._hash_key = hash_key

    def prepare(self, stream: DataFrame) -> DataFrame:
        eligible = stream.filter(
            ~col("manual_run").eqNullSafe(True) & (stripped("ban") != "")
        )
        items = with_turn(with_ban_hash(eligible, self._hash_key), self.window_days)
        projected = items.select("message_seq", "campaign_id", "account", "turn")
        return projected.unionByName(
            stream_releases(items, self.max_contenders), allowMissingColumns=True
        )

    def apply(self, load_id: str, batch: DataFrame) -> None:
        # Evaluating the batch commits the state, so materialize it exactly once, even on replay.
        rows = materialize(batch, "turns")
        is_item = col("message_seq").isNotNull()
        if not self.decisions.has(load_id):
            items = rows.filter(is_item)
            state_output = rows.filter(~is_item).select("turn.account", "turn")
            releases = state_output.filter(~is_placeholder())
            hot_accounts = state_output.filter(is_placeholder())
            if not hot_accounts.isEmpty():
                releases = releases.union(
                    self._releases_of(hot_accounts, load_id, items, releases)
                )
            decisions = with_blocker(items, releases).withColumn(
                "released", isnull("blocked_by")
            )
            self.decisions.append(
                load_id,
                decisions.select(
                    "message_seq", "campaign_id", "released", "blocked_by"
                ),
            )
        self.decisions.tidy_if_due()
        self.busy_releases.tidy_if_due()

    def _releases_of(
        self,
        hot_accounts: DataFrame,
        load_id: str,
        items: DataFrame,
        state_releases: DataFrame,
    ) -> DataFrame:
        """Store and return each hot account's latest prior release plus all releases among its pending items."""
        if self.busy_releases.has(load_id):
            return self.busy_releases.read([load_id])
        start_seqs = hot_accounts.selectExpr(
            "account", "turn.message_seq AS undecided_from"
        )
        known_releases = (
            state_releases.union(self.busy_releases.read_changes())
            if self.busy_releases.has_loads()
            else state_releases
        )
        latest = _get_latest_releases(
            lookup(known_releases, start_seqs, ["account"], "left_semi")
        )
        pending = lookup(items, start_seqs, ["account"], "inner").filter(
            "message_seq >= undecided_from"
        )
        candidates = (
            with_blocker(pending, latest)
            .filter("blocked_by IS NULL")
            .select("account", "message_seq", "turn")
        )
        return self.busy_releases.append(
            load_id,
            latest.union(compute_releases(candidates).select("turn.account", "turn")),
        )

    def result(self) -> DataFrame:
        return self.decisions.read()
