"""Fake notification services and a fault injection helper. None of them opens a network port."""

import json
import os
import sys
import uuid
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark import cloudpickle

from billherald.sources.tables import LoadTable
from billherald.sources.transports import Response, Transport

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class ScriptedService(Transport):
    """Returns scripted HTTP statuses per idempotency key (202 by default) and logs every call to disk."""

    def __init__(self, folder, script=None, max_concurrent_calls=None):
        self.folder = Path(folder, "calls")
        self.folder.mkdir(exist_ok=True)
        self.script = script or {}
        self.max_concurrent_calls = max_concurrent_calls
        self.notes = None

    def send(self, request):
        self.notes = self.notes or self.folder / uuid.uuid4().hex
        with self.notes.open("a") as log_file:
            print(json.dumps([request.idempotency_key, request.payload]), file=log_file)
        statuses = self.script.get(request.idempotency_key, [202] * request.attempt)
        if request.attempt > len(statuses):
            return None
        if statuses[request.attempt - 1] == "timeout":
            raise TimeoutError
        return Response.now(statuses[request.attempt - 1], f"answer {request.attempt}")

    def calls(self):
        return [
            json.loads(line)
            for log_path in self.folder.iterdir()
            for line in log_path.read_text().splitlines()
        ]

    def keys(self):
        return sorted(key for key, _ in self.calls())

    def callers(self):
        return len(list(self.folder.iterdir()))


class WorkerCrashingService(ScriptedService):
    """Kills its worker process once, right after the service receives the message with ``fatal_key``."""

    def __init__(self, folder, script, fatal_key):
        super().__init__(folder, script)
        self.fatal_key = fatal_key
        self.lost = Path(folder, "lost")

    def send(self, request):
        response = super().send(request)
        if request.idempotency_key == self.fatal_key and not self.lost.exists():
            self.lost.touch()
            os._exit(1)
        return response


@contextmanager
def stopped_at(table_path, published):
    """Inject a failure just before the table's load is published (after, if ``published``) and assert it is raised."""
    original_publish = LoadTable._publish

    def failing_publish(table, staging_dir, folder):
        if published or not table.path.endswith(table_path):
            original_publish(table, staging_dir, folder)
        if table.path.endswith(table_path):
            raise RuntimeError("stopped on purpose")

    with patch.object(LoadTable, "_publish", failing_publish), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
