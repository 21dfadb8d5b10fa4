"""Registry of built-in queries by name, used by the CLI and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from billherald.queries import (
    audiences,
    estimates,
    files,
    history,
    messages,
    notifications,
    promotions,
    steps,
    streams,
)

TOPICS = (
    audiences,
    files,
    messages,
    notifications,
    history,
    promotions,
    streams,
    estimates,
    steps,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for topic in TOPICS
    for name, query in vars(topic).items()
    if inspect.isfunction(query)
    and query.__module__ == topic.__name__
    and not name.startswith("_")
}
