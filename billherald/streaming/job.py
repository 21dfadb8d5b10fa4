"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from billherald.operators.skew import latest_per_key
from billherald.session import (
    exists,
    list_paths,
    scratch_scope,
    temporary_settings,
    write_text,
)
from billherald.sources.tables import FeedTable

# Keep state on disk and use changelog checkpointing so that each batch uploads only its changes.
ROCKSDB_STATE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

BatchSink = Callable[[DataFrame, int], None]


class StreamJob(ABC):
    """Base class for jobs that write micro-batches to tables under ``folder``, alongside the checkpoint.

    Load IDs are derived from batch IDs, so writes are idempotent when Spark replays a batch after a restart.
    Watermarks are not used because late rows must never be dropped. State whose key space grows with the data
    is therefore kept in the tables or in RocksDB rather than in executor memory.
    """

    output_mode = "append"
    # Session config overrides that apply only to this stream.
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before ``foreachBatch``. Filters and projections here are pushed down to the scan."""
        return stream

    @abstractmethod
    def apply(self, load_id: str, batch: DataFrame) -> None:
        """Apply one prepared micro-batch. Load IDs sort in batch order."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result as of the last applied batch."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, triggering every ``interval``, or with ``availableNow`` if none is given."""
        return self._start(stream, interval, self._apply_and_tidy)

    def follow(self, feed: FeedTable, interval: str | None = None) -> StreamingQuery:
        """Like :meth:`start`, but skip listing the feed generations that previous runs fully processed.

        The first batch planned by this run covers all generations sealed before it and writes a marker file to the
        checkpoint. A replayed batch writes no marker, since more data may have arrived after it was planned.
        """
        marker_dir = (
            f"{self._checkpoint}/feeds/{sha256(feed.path.encode()).hexdigest()}"
        )
        start_gen = _max_file_number(self.spark, marker_dir, 0)
        open_gen = feed.open_generation()
        if start_gen > open_gen:
            raise ValueError(
                f"{self._checkpoint} belongs to an earlier table at {feed.path}"
            )
        last_planned_id = _max_file_number(
            self.spark, f"{self._checkpoint}/offsets", -1
        )

        def apply_and_write_marker(batch: DataFrame, batch_id: int) -> None:
            self._apply_and_tidy(batch, batch_id)
            if (
                batch_id > last_planned_id
                and open_gen > start_gen
                and not exists(self.spark, f"{marker_dir}/{open_gen}")
            ):
                write_text(self.spark, f"{marker_dir}/{open_gen}", "")

        return self._start(feed.stream(start_gen), interval, apply_and_write_marker)

    def drain(self, stream: DataFrame) -> DataFrame:
        """Process all available input, then stop and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    @property
    def _checkpoint(self) -> str:
        return f"{self.folder}/checkpoint"

    def _start(
        self, stream: DataFrame, interval: str | None, sink: BatchSink
    ) -> StreamingQuery:
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(sink)
            .option("checkpointLocation", self._checkpoint)
            .trigger(**trigger)
        )
        # The query copies the session config at startup, so the overrides can be reverted afterwards.
        with temporary_settings(stream.sparkSession, self.settings):
            return writer.start()

    def _apply_and_tidy(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(f"batch-{batch_id:010d}", batch)


def _max_file_number(spark: SparkSession, folder: str, default: int) -> int:
    """Return the largest numeric file name in ``folder``, or ``default`` if there is none."""
    return max(
        map(int, re.findall(r"/(\d+)(?:,|}$)", list_paths(spark, f"{folder}/*"))),
        default=default,
    )


def with_batch_id(rows: DataFrame, load_id: str) -> DataFrame:
    """Add the load ID as an ``as_of_batch`` column, for use by :func:`from_latest_batch`."""
    return rows.withColumn("as_of_batch", lit(load_id))


def from_latest_batch(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Return the row from the latest batch for each key."""
    return latest_per_key(
        rows,
        keys,
        [
            "as_of_batch",
            *(name for name in rows.columns if name not in (*keys, "as_of_batch")),
        ],
    )
