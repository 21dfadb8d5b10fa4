"""Streaming jobs that consume notification service responses."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from billherald.functions.messages import (
    PERMANENT,
    RETRYABLE,
    SUCCESS,
    extract_channel,
    extract_run_id,
    extract_idempotency_key,
)
from billherald.functions.times import add_micros
from billherald.operators.delivery import (
    MAX_ATTEMPTS,
    classify_deliveries,
    counts_by_class,
)
from billherald.operators.sending import DELIVERED, EXHAUSTED
from billherald.operators.skew import lookup, with_running_aggregates, top_k
from billherald.operators.work import STANDARD_ROUTES
from billherald.session import run_concurrently, materialize
from billherald.sources.tables import RUN_BUCKETS, KeyedTable, LoadTable, bucket_for_key
from billherald.streaming.job import StreamJob, with_batch_id, from_latest_batch

RETRY, DEAD_LETTER = "RETRY", "DEAD_LETTER"

# Minimum sample size: hours with fewer attempts are never flagged as an outage.
MIN_OUTAGE_ATTEMPTS = 5


def first_attempts(attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Return the earliest ``max_attempts`` attempts per message, with their rank in ``place``."""
    return top_k(
        attempts, ["transaction_id"], ["sent_ts", "attempt_id"], max_attempts, "place"
    )


def retry_or_dead_letter(
    ranked_attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Derive each message's ``destination`` from :func:`first_attempts`. The earliest terminal response wins."""
    attempt = struct("place", "http_status", "answer_class")
    final_attempt = coalesce(
        F.min(when(col("answer_class") != RETRYABLE, attempt)), F.max(attempt)
    )
    per_message = (
        classify_deliveries(ranked_attempts)
        .groupBy("transaction_id")
        .agg(final_attempt.alias("last"))
    )
    response_class = col("last.answer_class")
    retries_exhausted = (response_class == RETRYABLE) & (
        col("last.place") == max_attempts
    )
    reason = when(response_class == PERMANENT, PERMANENT).when(
        retries_exhausted, EXHAUSTED
    )
    destination = (
        when(response_class == SUCCESS, DELIVERED)
        .when(reason.isNull(), RETRY)
        .otherwise(DEAD_LETTER)
    )
    return per_message.select(
        "transaction_id",
        destination.alias("destination"),
        reason.alias("reason"),
        col("last.place").alias("attempts"),
        col("last.http_status").alias("last_status"),
    )


class RetryQueues(StreamJob):
    """Maintains the retry and dead-letter tables.

    A late response can move a message in either direction, so each message's earliest attempts are stored and
    every batch reclassifies the messages it contains. Upserting a row with a different destination acts as a
    tombstone in the table the message leaves.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_attempts: int = MAX_ATTEMPTS
    ):
        super().__init__(spark, folder)
        self.max_attempts = max_attempts
        make_bucketed_table = partial(
            KeyedTable,
            spark,
            partition=bucket_for_key(extract_run_id("transaction_id"), RUN_BUCKETS),
        )
        self.attempts = make_bucketed_table(
            f"{folder}/attempts", partial(first_attempts, max_attempts=max_attempts)
        )
        keep_latest = partial(from_latest_batch, keys=("transaction_id",))
        self.tables = {
            name: make_bucketed_table(f"{folder}/{name.lower()}", keep_latest)
            for name in (RETRY, DEAD_LETTER)
        }

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("transaction_id", "attempt_id", "sent_ts", "http_status")

    def apply(self, load_id: str, batch: DataFrame) -> None:
        self.attempts.merge(load_id, batch)
        ranked_attempts = self.attempts.read(batch.select("transaction_id").distinct())
        routed = materialize(
            with_batch_id(
                retry_or_dead_letter(ranked_attempts, self.max_attempts), load_id
            ),
            "verdicts",
        )
        run_concurrently(
            self.spark,
            *(partial(self._update, name, load_id, routed) for name in self.tables),
        )
        for table in (self.attempts, *self.tables.values()):
            table.remove_superseded()

    def _update(self, destination: str, load_id: str, routed: DataFrame) -> None:
        matches_destination = col("destination") == destination
        changes = routed.filter(matches_destination)
        if self.tables[destination].loads():
            routed_elsewhere = routed.filter(~matches_destination)
            existing = (
                self.tables[destination]
                .read(routed_elsewhere.select("transaction_id"))
                .filter(matches_destination)
            )
            changes = changes.unionByName(
                routed_elsewhere.join(existing, "transaction_id", "left_semi")
            )
        self.tables[destination].merge(load_id, changes)

    def listed(self, destination: str) -> DataFrame:
        """Return the messages currently in the RETRY or DEAD_LETTER table."""
        return (
            self.tables[destination]
            .read()
            .filter(col("destination") == destination)
            .drop("as_of_batch")
        )

    def result(self) -> DataFrame:
        return self.listed(RETRY).unionByName(self.listed(DEAD_LETTER))


class DeliveryHealth(StreamJob):
    """Counts responses per hour and channel, flagging an outage when most are retryable failures.

    There is only one row per hour and channel regardless of volume, so the counts live in Spark's state store.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.hours = KeyedTable(
            spark,
            f"{folder}/hours",
            partial(from_latest_batch, keys=("hour_start", "moc")),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            classify_deliveries(stream)
            .groupBy(
                window("sent_ts", "1 hour").start.alias("hour_start"),
                extract_channel("transaction_id").alias("moc"),
            )
            .agg(*counts_by_class("count"), F.max("latency_ms").alias("max_latency_ms"))
        )

    def apply(self, load_id: str, batch: DataFrame) -> None:
        if load_id in self.hours.loads():
            # Spark only commits state when the batch is evaluated, so force evaluation on replay too.
            batch.write.format("noop").mode("append").save()
        self.hours.merge(load_id, with_batch_id(batch, load_id))
        self.hours.remove_superseded()

    def result(self) -> DataFrame:
        attempts = (
            col("success_count") + col("permanent_count") + col("retryable_count")
        )
        is_outage = (attempts >= MIN_OUTAGE_ATTEMPTS) & (
            2 * col("retryable_count") > attempts
        )
        return self.hours.read().drop("as_of_batch").withColumn("outage", is_outage)


def union_work_and_responses(items: DataFrame, attempts: DataFrame) -> DataFrame:
    """Union the work items due for delivery and the service responses into one stream of timestamped events."""
    due_items = items.filter(
        col("campaign_id").isin(*STANDARD_ROUTES) & ~col("manual_run").eqNullSafe(True)
    )
    responses = classify_deliveries(attempts).select(
        extract_idempotency_key(col("transaction_id")).alias("idempotency_key"),
        col("sent_ts").alias("event_ts"),
        (col("answer_class") == SUCCESS).alias("succeeded"),
    )
    return due_items.selectExpr(
        "idempotency_key", "enqueued_ts AS event_ts", "message_seq", "campaign_id"
    ).unionByName(
        responses.filter("idempotency_key IS NOT NULL"), allowMissingColumns=True
    )


def count_responses_by_deadline(
    items: DataFrame, responses: DataFrame, allowed_micros: int
) -> DataFrame:
    """Count each item's ``successes`` and ``failures`` between its enqueue time and its deadline, inclusive.

    Each count is the key's running total at the deadline minus the total just before the item was enqueued.
    For a key with n items and m responses this processes on the order of n + m rows, versus n * m for a range join.
    """
    lower_bound = struct(add_micros("event_ts", -1).alias("at"), lit(-1).alias("sign"))
    upper_bound = struct(
        add_micros("event_ts", allowed_micros).alias("at"), lit(1).alias("sign")
    )
    bounds = items.select("*", inline(array(lower_bound, upper_bound)))
    join_keys = ["idempotency_key", "at"]
    count_cols = ("successes", "failures")
    events = responses.selectExpr(
        "idempotency_key",
        "event_ts AS at",
        "int(succeeded) AS successes",
        "int(NOT succeeded) AS failures",
    ).unionByName(bounds.select(*join_keys), allowMissingColumns=True)
    timeline = events.groupBy(*join_keys).agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    running_totals = with_running_aggregates(
        timeline, ["idempotency_key"], ["at"], dict.fromkeys(count_cols, F.sum)
    )
    return (
        lookup(bounds, running_totals, join_keys)
        .groupBy("message_seq", "campaign_id", col("event_ts").alias("enqueued_ts"))
        .agg(
            *(
                coalesce(F.sum(col("sign") * col(name)), lit(0)).alias(name)
                for name in count_cols
            )
        )
    )


class OverdueWork(StreamJob):
    """Reports work items with no successful delivery by their deadline. Consumes :func:`union_work_and_responses`.

    Either source may lag the other, so each batch evaluates its own items and re-evaluates any earlier items
    affected by its responses.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        allowed_delay: timedelta = timedelta(hours=1),
    ):
        super().__init__(spark, folder)
        self.allowed_micros = allowed_delay // timedelta(microseconds=1)
        self.events = LoadTable(spark, f"{folder}/events")
        seq_range_bucket = bucket_for_key(expr("message_seq DIV 1000000"), RUN_BUCKETS)
        keep_latest = partial(from_latest_batch, keys=("message_seq",))
        self.items = KeyedTable(
            spark, f"{folder}/items", keep_latest, partition=seq_range_bucket
        )

    def apply(self, load_id: str, batch: DataFrame) -> None:
        items = responses = self.events.append(load_id, batch)
        if len(self.events.loads()) > 1:
            items, responses = self._affected_by(items)
        response_counts = count_responses_by_deadline(
            items.filter("message_seq IS NOT NULL"),
            responses.filter("message_seq IS NULL"),
            self.allowed_micros,
        )
        self.items.merge(load_id, with_batch_id(response_counts, load_id))
        self.items.remove_superseded()
        self.events.tidy_if_due()

    def _affected_by(self, new_events: DataFrame) -> tuple[DataFrame, DataFrame]:
        """For the keys in ``new_events``, return the stored events to re-evaluate and those needed to evaluate them."""
        time_range = new_events.agg(
            F.min(unix_micros("event_ts")), F.max(unix_micros("event_ts"))
        ).first()
        min_ts, max_ts = (
            timestamp_micros(lit(micros).cast("bigint")) for micros in time_range
        )
        in_window = col("event_ts").between(
            add_micros(min_ts, -self.allowed_micros),
            add_micros(max_ts, self.allowed_micros),
        )
        keys = new_events.select("idempotency_key").distinct()
        events = lookup(
            self.events.read().filter(in_window), keys, ["idempotency_key"], "left_semi"
        )
        return events.filter(col("event_ts") <= max_ts), events

    def result(self) -> DataFrame:
        overdue = self.items.read().filter("successes = 0")
        return overdue.selectExpr(
            "message_seq", "campaign_id", "enqueued_ts", "failures AS failed_attempts"
        )
