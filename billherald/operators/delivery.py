"""Send messages to the notification service.

Spark may rerun a task, so delivery is at-least-once. Every request carries the message's transaction
id as its idempotency key, which the service uses to deduplicate.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    get,
    inline,
    lit,
    struct,
    timestamp_micros,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.types import StructType

from billherald.functions.messages import PERMANENT, RETRYABLE, SUCCESS, answer_class
from billherald.operators.narrowing import bloom_prefilter_if_large
from billherald.operators.sending import (
    CONSUMED_COLUMNS,
    DELIVERED,
    EXHAUSTED,
    PENDING,
    REJECTED,
    send_partition,
)
from billherald.sources.transports import OfflineTransport, ReplayTransport, Transport

MAX_ATTEMPTS = 5

# Result columns that describe a message's delivery status.
OUTCOME_COLUMNS = ("result", "attempts", "last_status", "last_sent_ts", "last_response")

_OUTCOME_SCHEMA = "result string, attempts int, last_status int, last_sent_micros bigint, last_response string"


def classify_deliveries(attempts: DataFrame) -> DataFrame:
    """Add ``answer_class``, which classifies each response by its HTTP status."""
    return attempts.withColumn("answer_class", answer_class(col("http_status")))


def counts_by_class(suffix: str) -> list[Column]:
    """Return one count aggregate per response class, aliased ``success_<suffix>`` and so on."""
    return [
        count_if(col("answer_class") == name).alias(f"{name.lower()}_{suffix}")
        for name in (SUCCESS, PERMANENT, RETRYABLE)
    ]


def has_failed() -> Column:
    """Return whether a message's ``result`` is a terminal failure."""
    return col("result").isin(REJECTED, EXHAUSTED)


def dead_letters(messages: DataFrame, results: DataFrame) -> DataFrame:
    """Return the full messages that failed terminally, each with its outcome and last response.

    Failures are rare, so other messages are filtered out during the scan to avoid shuffling their payloads.
    """
    failed = results.filter(has_failed()).select("transaction_id", *OUTCOME_COLUMNS)
    return bloom_prefilter_if_large(messages, failed, ["transaction_id"]).join(
        failed, "transaction_id"
    )


def deliver(
    routed: DataFrame,
    transport: Transport,
    keep_cols: Sequence[str] = (),
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Send the messages prepared by ``transport.route`` and return a ``result`` for each.

    Every evaluation of the returned DataFrame sends the messages, so it must be written once and then read back.
    Failures are isolated per message. Attempts run in rounds of ``max_attempts``, resuming from the optional
    ``tries_used`` column. If the columns from :func:`~billherald.operators.suppression.with_turn` are present,
    each account's requests are sent in order.
    """
    is_ordered = "turn" in routed.columns
    is_online = not isinstance(transport, OfflineTransport)
    # Each task sends one request at a time, so the partition count caps concurrency.
    partition_args = (
        [transport.max_concurrent_calls] if transport.max_concurrent_calls else []
    )
    if is_ordered and is_online:
        routed = routed.repartition(*partition_args, "account").sortWithinPartitions(
            "account", "message_seq", "transaction_id"
        )
    elif partition_args:
        routed = routed.repartition(*partition_args, "transaction_id")
    defaults = {"tries_used": lit(0), "turn": lit(None).cast("string")}
    messages = routed.withColumns(
        {n: v for n, v in defaults.items() if n not in routed.columns}
    ).select("transaction_id", *keep_cols, "turn", *CONSUMED_COLUMNS)
    if is_online:
        schema = StructType(
            [
                *messages.drop(*CONSUMED_COLUMNS).schema,
                *StructType.fromDDL(_OUTCOME_SCHEMA),
            ]
        )
        results = messages.mapInArrow(
            partial(send_partition, transport=transport, max_attempts=max_attempts),
            schema,
        )
    else:
        results = messages.select("*", inline(_outcome_from_route(max_attempts))).drop(
            *CONSUMED_COLUMNS
        )
    timestamped = results.withColumn(
        "last_sent_ts", timestamp_micros("last_sent_micros")
    ).drop("last_sent_micros")
    return timestamped if is_ordered else timestamped.drop("turn")


def _outcome_from_route(max_attempts: int) -> Column:
    """Replay the responses in ``route`` up to the first terminal one and return the outcome as a one-element array."""
    attempts_used = col("tries_used")
    attempt_limit = attempts_used - attempts_used % max_attempts + max_attempts
    attempts = F.filter(
        "route",
        lambda response: (response.place > attempts_used)
        & (response.place <= attempt_limit),
    )
    terminal_responses = F.filter(
        attempts, lambda response: answer_class(response.http_status) != RETRYABLE
    )

    def build_outcome(last: Column) -> Column:
        response_class = answer_class(last.http_status)
        terminal_result = when(response_class == SUCCESS, DELIVERED).when(
            response_class == PERMANENT, REJECTED
        )
        result = terminal_result.when(last.place == attempt_limit, EXHAUSTED).otherwise(
            PENDING
        )
        return struct(
            result,
            coalesce(last.place, "tries_used"),
            last.http_status,
            last.sent_micros,
            last.text,
        )

    last_response = coalesce(
        get(terminal_responses, 0), try_element_at(attempts, lit(-1))
    )
    return transform(array(last_response), build_outcome).cast(
        f"array<struct<{_OUTCOME_SCHEMA}>>"
    )


def replay_deliveries(
    messages: DataFrame, attempts: DataFrame, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Derive delivery results from the service's logged responses. Nothing is sent, so no payload is needed."""
    transport = ReplayTransport(attempts)
    return deliver(
        transport.route(messages.withColumn("payload", lit("")), MAX_ATTEMPTS),
        transport,
        keep_cols,
    )
