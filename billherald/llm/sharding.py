"""Document sharding that limits data movement when shards are added, drained or reweighted.

A :class:`~billherald.llm.hash_tree.HashTree` assigns shards by document ID alone, so duplicate texts and documents
from the same source are distributed like any others. Documents within a shard are ordered by hash, which gives a
pseudorandom order that is reproducible across runs. Only IDs are sent to Python workers.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    crc32,
    expr,
    length,
    lit,
    map_from_arrays,
    shiftright,
    struct,
    xxhash64,
)

from billherald.llm.batches import as_numpy
from billherald.llm.hash_tree import HashTree
from billherald.operators.skew import with_running_aggregates

# Per-document storage overhead for the ID and text length.
HEADER_BYTES = 16

# Each shard's slots are numbered in 2 ** _SLICE_BITS slices, so that no single task sorts an entire shard.
_SLICE_BITS = 10
_DUPLICATES_PER_BATCH = 1 << 16
_IDENTITY_COLUMNS = ("doc_id", "size", "text_crc32")


def get_shard(doc_id: Column | str, tree: HashTree) -> Column:
    """Return the shard number for a document ID. All null IDs map to the same shard."""
    shard_udf = arrow_udf(lambda keys: pa.array(tree.place(as_numpy(keys))), "int")
    return shard_udf(
        xxhash64((col(doc_id) if isinstance(doc_id, str) else doc_id).cast("long"))
    )


def assign_shards(documents: DataFrame, tree: HashTree) -> DataFrame:
    """Build a manifest with each row's ``doc_id``, stored ``size``, ``text_crc32``, ``shard`` and ``slot``.

    Slots within a shard are contiguous and start at 0. Null and empty texts count as zero bytes, and long texts are
    counted in full. Rows with the same ID (including null) share a shard, and duplicate rows get consecutive slots.
    Extra columns are ignored, and empty input produces an empty result.
    """
    row_counts = documents.groupBy(*_build_identity_columns()).agg(
        count("*").alias("copies")
    )
    sharded = row_counts.withColumns(
        {
            "shard": get_shard("doc_id", tree),
            "lot": xxhash64(*_IDENTITY_COLUMNS),
            "end": col("copies"),
        }
    )
    slice_id = shiftright("lot", 64 - _SLICE_BITS)
    running_counts = with_running_aggregates(
        sharded,
        ["shard"],
        ["lot", *_IDENTITY_COLUMNS],
        {"end": F.sum},
        slice_of=slice_id,
    )
    batch_starts = running_counts.withColumn(
        "start",
        expr(f"explode(sequence(end - copies, end - 1, {_DUPLICATES_PER_BATCH}))"),
    )
    slot_expr = f"explode(sequence(start, least(start + {_DUPLICATES_PER_BATCH}, end) - 1)) AS slot"
    return batch_starts.selectExpr(*_IDENTITY_COLUMNS, "shard", slot_expr)


def write_shards(documents: DataFrame, tree: HashTree, path: str) -> None:
    """Write each full row as a ``document`` struct to a new directory, partitioned as ``path/region=/rack=/shard=``.

    Reading a shard's files in name order returns its rows in the slot order of :func:`assign_shards`, and edge cases
    are handled the same way. Large shards are written by multiple tasks.
    """
    records = documents.select(
        struct("*").alias("document"), *_build_identity_columns()
    )
    sharded = records.withColumns(
        {"shard": get_shard("doc_id", tree), "lot": xxhash64(*_IDENTITY_COLUMNS)}
    )
    shard_numbers = lit([shard.number for shard in tree.shards])
    location_cols = {
        level: map_from_arrays(
            shard_numbers, lit([getattr(shard, level) for shard in tree.shards])
        )[col("shard")]
        for level in ("region", "rack")
    }
    sort_cols = [*location_cols, "shard", "lot", *_IDENTITY_COLUMNS]
    sorted_records = (
        sharded.withColumns(location_cols)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    sorted_records.select(*location_cols, "shard", "document").write.partitionBy(
        *location_cols, "shard"
    ).parquet(path)


def plan_moves(manifest: DataFrame, tree: HashTree) -> DataFrame:
    """Return the manifest rows that ``tree`` assigns to a different shard, each with its ``new_shard``."""
    return manifest.withColumn("new_shard", get_shard("doc_id", tree)).filter(
        "new_shard != shard"
    )


def _build_identity_columns() -> list[Column]:
    text_bytes = coalesce("text", lit("")).cast("binary")
    columns = (
        col("doc_id").cast("long"),
        length(text_bytes).cast("long") + HEADER_BYTES,
        crc32(text_bytes),
    )
    return [column.alias(name) for column, name in zip(columns, _IDENTITY_COLUMNS)]
