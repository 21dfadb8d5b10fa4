"""Executor-side Python delivery code that calls the transport for each message."""

from __future__ import annotations

import logging
import sys
from collections.abc import Iterable, Iterator
from contextlib import closing
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle

from billherald.sources.transports import Response, Request, Transport

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DELIVERED = "DELIVERED"
REJECTED = "REJECTED"
EXHAUSTED = "EXHAUSTED"
PENDING = "PENDING"
# Not sent because an earlier item was just delivered to the same account.
HELD = "HELD"

# Input columns that only the transport needs; they are not sent back to the JVM.
CONSUMED_COLUMNS = ("payload", "route", "tries_used")


class Message(NamedTuple):
    """The input columns needed to send a message."""

    transaction_id: str
    payload: str
    route: Any
    tries_used: int = 0
    turn: dict[str, Any] | None = None


class Outcome(NamedTuple):
    """A message's delivery result and attempt count, with the last response if there was one."""

    result: str
    attempts: int
    last_status: int | None = None
    last_sent_micros: int | None = None
    last_response: str | None = None


OUTCOME_TYPE = pa.struct(
    zip(Outcome._fields, ("string", "int32", "int32", "int64", "string"), strict=True)
)


def send_with_retries(
    transport: Transport, message: Message, max_attempts: int
) -> Outcome:
    """Send a message, retrying until it is delivered, rejected or out of attempts, or the transport returns None.

    The attempt count resumes from ``tries_used``, so a message finishes a partly used retry budget or starts a new one.
    """
    outcome = Outcome(PENDING, message.tries_used)
    while outcome.result == PENDING and message.route is not None:
        attempt = outcome.attempts + 1
        request = Request(
            message.transaction_id,
            message.payload,
            attempt,
            message.route,
            message.tries_used,
        )
        try:
            response = transport.send(request)
        except Exception as error:
            logging.getLogger(__name__).warning(
                "Transport error: %s", type(error).__name__
            )
            response = Response.now(None, type(error).__name__)
        if response is None:
            break
        retry_result = PENDING if attempt % max_attempts else EXHAUSTED
        outcome = Outcome(
            get_terminal_result(response.http_status) or retry_result,
            attempt,
            *response,
        )
    return outcome


def get_terminal_result(http_status: int | None) -> str | None:
    """Return the terminal result for an HTTP status, or None if it is retryable."""
    if http_status is None or http_status == 429:
        return None
    return (
        DELIVERED
        if http_status < 300
        else REJECTED if http_status // 100 == 4 else None
    )


def send_partition(
    batches: Iterable[pa.RecordBatch], transport: Transport, max_attempts: int
) -> Iterator[pa.RecordBatch]:
    """Send a partition's messages in input order and append the outcome columns.

    Messages with a ``turn`` must be sorted by account and queue order. Once an item is delivered, the
    account's later items within its suppression window are held, so only the last delivery needs to be tracked.
    """
    last_delivered = None
    with closing(transport):
        for batch in batches:
            outcomes = []
            for message in _iter_messages(batch):
                if (
                    message.turn
                    and last_delivered
                    and _blocks(last_delivered, message.turn)
                ):
                    outcome = Outcome(HELD, message.tries_used)
                else:
                    outcome = send_with_retries(transport, message, max_attempts)
                    last_delivered = (
                        message.turn if outcome.result == DELIVERED else last_delivered
                    )
                outcomes.append(outcome)
            passthrough = batch.drop_columns(CONSUMED_COLUMNS)
            outcome_cols = pa.array(outcomes, OUTCOME_TYPE).flatten()
            yield pa.RecordBatch.from_arrays(
                [*passthrough.columns, *outcome_cols],
                [*passthrough.schema.names, *Outcome._fields],
            )


def _iter_messages(batch: pa.RecordBatch) -> Iterator[Message]:
    """Iterate over a batch's messages. Column-wise conversion via pandas is several times faster than per value."""
    return map(
        Message,
        *(batch[name].to_pandas(integer_object_nulls=True) for name in Message._fields),
    )


def _blocks(last_delivered: dict[str, Any], item: dict[str, Any]) -> bool:
    same_account = last_delivered["account"] == item["account"]
    return (
        same_account
        and last_delivered["message_seq"] < item["message_seq"]
        and item["queued"] <= last_delivered["until"]
    )
