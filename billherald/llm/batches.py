"""Helpers for applying Python functions to Arrow batches sized to fit in executor memory."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A task's intermediate arrays use roughly 25 times as much memory as the input text batch.
BATCH_BYTES = 4 << 20

Record = dict[str, Any]
Batches = Iterable[pa.RecordBatch]


def limit_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to ``BATCH_BYTES``, or to a single row if that row is larger."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def map_batches(
    rows: DataFrame,
    transform: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema: str,
) -> DataFrame:
    """Replace each batch with the columns returned by ``transform``, which may change the row count."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict(transform(batch), arrow_schema)

    return _map_partitions(rows, process_partition, schema)


def map_column(
    rows: DataFrame,
    name: str,
    transform: Callable[[pa.Array], Mapping[str, Any]],
    added: str,
) -> DataFrame:
    """Replace one column with the columns returned by ``transform``, preserving the rows and all other columns."""
    passthrough_cols = [column for column in rows.columns if column != name]
    return map_batches(
        rows,
        lambda batch: {column: batch[column] for column in passthrough_cols}
        | dict(transform(batch[name])),
        ", ".join([*get_column_ddl(rows, passthrough_cols), added]),
    )


def map_records(
    rows: DataFrame,
    process: Callable[[Iterator[Record]], Iterable[Record]],
    schema: str,
) -> DataFrame:
    """Stream each partition through ``process`` as dictionaries. Best suited to rows that are expensive to process."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, estimated_bytes = [], 0
        for record in process(
            record for batch in batches for record in batch.to_pylist()
        ):
            buffer.append(record)
            estimated_bytes += sum(
                len(value) if isinstance(value, bytes) else 64
                for value in record.values()
            )
            if estimated_bytes >= BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, estimated_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return _map_partitions(rows, process_partition, schema)


def _map_partitions(
    rows: DataFrame, run: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``run`` to each partition, then release unused memory so reused workers don't hold it while idle."""

    def run_and_release(batches: Batches) -> Batches:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
            malloc_trim(0)

    limit_batch_size(rows.sparkSession)
    return rows.mapInArrow(run_and_release, schema)


def get_column_ddl(rows: DataFrame, columns: Sequence[str]) -> list[str]:
    """Return the DDL definition (name and type) of each given column."""
    return [f"`{name}` {rows.schema[name].dataType.simpleString()}" for name in columns]


def as_numpy(values: pa.Array) -> np.ndarray:
    """Convert an Arrow array to NumPy. String values become Python ``str`` objects."""
    return values.to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def as_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and segment offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
