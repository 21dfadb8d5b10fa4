"""Spark session setup and helpers for intermediate results in the shared scratch directory."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope_folders: ContextVar[list[str] | None] = ContextVar("scope_folders", default=None)
# Maps (session ID, setting name) to (reference count of active overrides, original value).
_setting_overrides: dict[tuple[str, str], tuple[int, str | None]] = {}
_settings_lock = threading.Lock()

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Parquet keeps min/max statistics for this timestamp type, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A processor batch compiles more stages than the default codegen cache holds, and the next batch reuses them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # AQE regenerates the full plan description after every stage, and the default mode is verbose.
    "spark.sql.ui.explainMode": "simple",
    # No job adds classes to its session, so executors can skip class lookups on the driver during codegen.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    builder = SparkSession.builder.appName("billherald").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Name a new folder under the shared folder that the cluster gives in ``spark.checkpoint.dir``."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise ValueError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="billherald-")
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    folder = f"{checkpoint_dir.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    if (tracked_folders := _scope_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


def materialize(
    rows: DataFrame, purpose: str, partition_by: str | None = None
) -> DataFrame:
    """Write a DataFrame to scratch Parquet and read it back, to truncate its lineage and survive executor loss."""
    spark = rows.sparkSession
    folder = scratch_folder(spark, purpose)
    rows.write.parquet(folder, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Track the scratch folders created inside the block and delete them on exit.

    Shuffle files are removed as soon as the action that wrote them finishes. Yields a :func:`materialize` variant for
    results that must outlive the block; they belong to the enclosing scope, if there is one.
    """
    materialize_in_outer_scope = partial(copy_context().run, materialize)
    token = _scope_folders.set(folders := [])
    try:
        with temporary_settings(spark, {_SHUFFLE_CLEANUP_SETTING: "true"}):
            yield materialize_in_outer_scope
    finally:
        _scope_folders.reset(token)
        for folder in folders:
            hadoop_path, fs = resolve_hadoop_path(spark, folder)
            fs.delete(hadoop_path, True)


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. If blocks overlap, the last one to exit restores the original values."""
    session_id = spark._jsparkSession.sessionUUID()
    with _settings_lock:
        for name, value in settings.items():
            ref_count, original = _setting_overrides.get((session_id, name)) or (
                0,
                spark.conf.get(name, None),
            )
            _setting_overrides[session_id, name] = (ref_count + 1, original)
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            for name in settings:
                ref_count, original = _setting_overrides.pop((session_id, name))
                if ref_count > 1:
                    _setting_overrides[session_id, name] = (ref_count - 1, original)
                elif original is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, original)


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``Path`` and ``FileSystem`` for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    hadoop_path, fs = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a path."""
    hadoop_path, fs = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file on the driver."""
    hadoop_path, fs = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    hadoop_path, fs = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def list_paths(spark: SparkSession, pattern: str) -> str:
    """Return the paths matching a glob. They are fetched from the JVM as one string, since there may be thousands."""
    hadoop_path, fs = resolve_hadoop_path(spark, pattern)
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.globStatus(hadoop_path)
    )
    return spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, waiting for all of them to finish before raising any error."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
