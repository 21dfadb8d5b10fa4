"""Tests for message delivery: retries, outcomes, restarts and the HTTP transport."""

import http.client
import io
import pickle
from unittest.mock import Mock, patch

import pytest
from billherald.operators.sending import Message, send_with_retries
from billherald.queries.statements import statement
from billherald.sources import transports
from billherald.sources.transports import (
    HttpTransport,
    NoOpTransport,
    get_configured_transport,
)
from tests.support import session_settings

# Dummy token and nonexistent host.
TOKEN = "made-up-token"
URL = "https://notify.example.com/api/"

SCRIPTED_RESPONSES = {
    "at once": [202],
    "third time": ["timeout", 429, 200, 400],
    "refused": [503, 404, 200],
    "never": [500, 302, "timeout", 429, 503, 200],
    "no answer yet": [500],
}


class FakeSocket:
    """Fake socket that records sent bytes and replays scripted responses or errors."""

    def __init__(self, *responses):
        self.responses = list(responses)
        self.sent = b""
        self.connections = 0

    def connect(self):
        connection = http.client.HTTPConnection("notify.example.com")
        connection.sock, connection.auto_open = self, False
        self.connections += 1
        return connection

    def sendall(self, data):
        self.sent += data

    def makefile(self, _mode):
        response = self.responses.pop(0)
        if isinstance(response, Exception):
            return Mock(readline=Mock(side_effect=response))
        return io.BytesIO(f"HTTP/1.1 {response}\r\nContent-Length: 0\r\n\r\n".encode())

    def close(self):
        pass


def post(sock, idempotency_key="run:C:1-email"):
    message = Message(idempotency_key, payload='{"name": "Zoë"}', route="")
    with patch.object(HttpTransport, "connect", sock.connect), patch(
        "time.sleep"
    ) as mock_sleep:
        outcome = send_with_retries(HttpTransport(URL, TOKEN), message, max_attempts=5)
    return outcome, [call.args[0] for call in mock_sleep.call_args_list]


def test_http_request_includes_token_idempotency_key_and_payload():
    sock = FakeSocket("202 Accepted")
    assert post(sock)[0][:3] == ("DELIVERED", 1, 202)
    head, _, body = sock.sent.decode().partition("\r\n\r\n")
    assert head.startswith("POST /api/v1/notifications ") and body == '{"name": "Zoë"}'
    expected = {
        f"Authorization: Bearer {TOKEN}",
        "Idempotency-Key: run:C:1-email",
        "Content-Type: application/json",
    }
    assert expected <= set(head.split("\r\n"))


def test_http_errors_are_retried_with_backoff_and_connection_reuse():
    sock = FakeSocket(
        "503 Busy", TimeoutError(), "429 Slow down\r\nRetry-After: 7", "200 OK"
    )
    outcome, delays = post(sock)
    assert (
        outcome[:3] == ("DELIVERED", 4, 200)
        and delays == [0, 0.5, 1, 7]
        and sock.connections == 2
    )


def test_idempotency_key_cannot_inject_headers():
    sock = FakeSocket()
    assert (
        post(sock, "1\r\nOther: x-email")[0].result == "EXHAUSTED" and sock.sent == b""
    )


def test_transport_uses_session_config_and_omits_token_from_repr(spark):
    assert isinstance(get_configured_transport(spark), NoOpTransport)
    with session_settings(
        spark, {transports.URL_SETTING: URL, transports.TOKEN_SETTING: TOKEN}
    ):
        transport = pickle.loads(pickle.dumps(get_configured_transport(spark)))
    assert (transport.connect().timeout, transport.max_concurrent_calls) == (
        30,
        16,
    ) and TOKEN not in repr(transport)
    for url, token in (("http://notify.example.com", TOKEN), (URL, "")):
        with pytest.raises(ValueError):
            HttpTransport(url, token)
