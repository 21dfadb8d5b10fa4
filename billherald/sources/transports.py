"""Transports for the notification service. Each Spark task uses its own copy of a transport."""

from __future__ import annotations

import http.client
import sys
import time
from abc import ABC, abstractmethod
from dataclasses import dataclass, field
from typing import Any, NamedTuple
from urllib.parse import urlsplit

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    row_number,
    sort_array,
    struct,
    unix_micros,
)

# Pickle transports by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

URL_SETTING = "spark.billherald.delivery.url"
# Spark redacts settings whose name contains "token" from its logs.
TOKEN_SETTING = "spark.billherald.delivery.token"
CONCURRENCY_SETTING = "spark.billherald.delivery.maxConcurrentCalls"

NOTIFICATIONS_PATH = "/v1/notifications"


class Request(NamedTuple):
    """A single delivery attempt, with the ``route`` assigned by :meth:`Transport.route`.

    ``attempt`` is 1-based and includes the ``earlier_tries`` from previous runs.
    """

    idempotency_key: str
    payload: str
    attempt: int
    route: Any
    earlier_tries: int = 0


class Response(NamedTuple):
    """A service response: HTTP status (None after a transport error), timestamp in epoch microseconds and body."""

    http_status: int | None
    sent_micros: int
    text: str | None = None

    @classmethod
    def now(cls, http_status: int | None, text: str | None = None) -> Response:
        return cls(http_status, time.time_ns() // 1000, text)


class Transport(ABC):
    """Sends messages to the service. ``max_concurrent_calls`` is a cluster-wide concurrency limit."""

    max_concurrent_calls: int | None = None

    def route(self, messages_df: DataFrame, max_attempts: int) -> DataFrame:
        """Add a ``route`` column with the data :meth:`send` needs for up to ``max_attempts``, or null if unsendable."""
        return messages_df.withColumn("route", lit(""))

    @abstractmethod
    def send(self, request: Request) -> Response | None:
        """Make one delivery attempt. An exception counts as a transport error; None leaves the message pending."""

    def close(self) -> None:
        """Release any resources opened by the task."""
        return None


class OfflineTransport(Transport):
    """Makes no network calls. A message's ``route`` already lists its responses, so Spark computes the result."""

    ROUTE = "array<struct<place int, http_status int, sent_micros bigint, text string>>"

    def send(self, request: Request) -> None:
        return None


class NoOpTransport(OfflineTransport):
    """Provides no responses, so every message stays pending."""

    def route(self, messages_df: DataFrame, max_attempts: int) -> DataFrame:
        return messages_df.withColumn("route", lit(None).cast(self.ROUTE))


class DryRunTransport(Transport):
    """Treats every message as accepted without sending it, for campaign dry runs."""

    def send(self, request: Request) -> Response:
        return Response.now(http.HTTPStatus.ACCEPTED.value)


class ReplayTransport(OfflineTransport):
    """Replays a run from the service's log: a message's n-th attempt gets its n-th logged response."""

    def __init__(self, attempts_df: DataFrame):
        self._attempts = attempts_df

    def route(self, messages_df: DataFrame, max_attempts: int) -> DataFrame:
        window = Window.partitionBy("transaction_id").orderBy("sent_ts", "attempt_id")
        ranked_df = self._attempts.withColumn(
            "place", row_number().over(window)
        ).filter(col("place") <= max_attempts)
        response = struct(
            "place", "http_status", unix_micros("sent_ts"), "response_text"
        )
        # Unlike groupBy, the window preserves the log's sort order, so the join need not sort it again.
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        route = sort_array(collect_list(response).over(unbounded_window)).cast(
            self.ROUTE
        )
        routes_df = (
            ranked_df.withColumn("route", route)
            .filter("place = 1")
            .select("transaction_id", "route")
        )
        return messages_df.join(routes_df, "transaction_id", "left")


@dataclass
class HttpTransport(Transport):
    """Posts to the live service. Each task sends requests sequentially over one persistent connection.

    Retries use exponential backoff, or the service's last ``Retry-After`` value if that is longer.
    """

    url: str
    token: str = field(repr=False)
    timeout_seconds: float = 30.0
    max_concurrent_calls: int = 16
    first_wait_seconds: float = 0.5
    longest_wait_seconds: float = 60.0
    _connection: http.client.HTTPConnection | None = field(
        default=None, init=False, repr=False
    )
    _asked_wait_seconds: float = field(default=0.0, init=False, repr=False)

    def __post_init__(self) -> None:
        parsed_url = urlsplit(self.url)
        if parsed_url.scheme != "https" or not parsed_url.hostname:
            raise ValueError(
                "The delivery endpoint must be an https URL, since calls carry its token"
            )
        if not self.token:
            raise ValueError("The delivery endpoint needs a token")

    def connect(self) -> http.client.HTTPConnection:
        """Create the connection. Override this to use a proxy or a private certificate authority."""
        return http.client.HTTPSConnection(
            urlsplit(self.url).netloc, timeout=self.timeout_seconds
        )

    def send(self, request: Request) -> Response:
        failures = request.attempt - request.earlier_tries - 1
        backoff = self.first_wait_seconds * 2 ** (failures - 1) if failures else 0.0
        time.sleep(
            min(max(backoff, self._asked_wait_seconds), self.longest_wait_seconds)
        )
        self._asked_wait_seconds = 0.0
        self._connection = self._connection or self.connect()
        # Request headers required by the service.
        headers = {
            "Authorization": f"Bearer {self.token}",
            "Content-Type": "application/json",
            "Idempotency-Key": request.idempotency_key.encode(),
        }
        path = urlsplit(self.url).path.rstrip("/") + NOTIFICATIONS_PATH
        try:
            self._connection.request("POST", path, request.payload.encode(), headers)
            response = self._connection.getresponse()
            text = response.read().decode(errors="replace")
        except Exception:
            self.close()
            raise
        retry_after = response.getheader("Retry-After", "")
        self._asked_wait_seconds = (
            float(retry_after) if retry_after.isdecimal() else 0.0
        )
        return Response.now(response.status, text)

    def close(self) -> None:
        if self._connection:
            self._connection.close()
        self._connection = None


def get_configured_transport(spark: SparkSession) -> Transport:
    """Build an HTTP transport from the Spark config, or a no-op transport if no URL is set."""
    url = spark.conf.get(URL_SETTING, None)
    if not url:
        return NoOpTransport()
    max_concurrent_calls = int(
        spark.conf.get(CONCURRENCY_SETTING, str(HttpTransport.max_concurrent_calls))
    )
    return HttpTransport(
        url,
        spark.conf.get(TOKEN_SETTING, ""),
        max_concurrent_calls=max_concurrent_calls,
    )
