"""Skew-resistant joins, rankings and running aggregates."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    col,
    dense_rank,
    expr,
    isnotnull,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from billherald.functions.times import time_bucket
from billherald.session import materialize

_SALT_COUNT = 256
_PARTITIONS_PER_SPLIT = 8
# A hot key has more than _HOT_ROWS rows and more than 1/_MOST_HOT_KEYS of all rows, which caps the number of hot keys.
_HOT_ROWS, _MOST_HOT_KEYS = 50_000, 1_000


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join rows to a lookup table so that adaptive query execution can split skewed partitions.

    Spark splits a skewed join only if both sides come straight from a shuffle and no later step relies
    on the join's partitioning. A table that was just grouped by the join key breaks the first condition,
    and a downstream aggregation breaks the second. Also joining on a hash of the keys, salted with the table's
    column names, restores both. There is no broadcast hint: Spark broadcasts when the table's size allows.
    """
    if any(rows.schema[key].dataType != table.schema[key].dataType for key in keys):
        raise TypeError(
            f"The keys {list(keys)} need the same types on both sides, or their hashes would differ"
        )
    key_aliases = {key: f"_table_{key}" for key in keys}
    salt = zlib.crc32(" ".join(table.columns).encode())
    equality_op = "<=>" if nulls_match else "="
    hash_condition = " = ".join(
        f"xxhash64({salt}, {', '.join(side_keys)})"
        for side_keys in (keys, key_aliases.values())
    )
    key_condition = " AND ".join(
        f"{key} {equality_op} {alias}" for key, alias in key_aliases.items()
    )
    joined = rows.join(
        table.withColumnsRenamed(key_aliases),
        expr(f"{hash_condition} AND {key_condition}"),
        how,
    )
    return joined.drop(*key_aliases.values())


def join_bucketed_table(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    bucket_columns: Sequence[str],
) -> DataFrame:
    """Run an inner :func:`lookup` without shuffling a table bucketed by join keys that include the first one.

    The rows are shuffled to match the table's buckets. Spark cannot split a bucket, so hot keys are detected first
    and their rows are joined to the few matching table rows with a regular :func:`lookup`.
    """
    if keys[0] not in bucket_columns or not set(bucket_columns) <= set(keys):
        return lookup(rows, table, keys, "inner")
    rows = materialize(rows.filter(isnotnull(keys[0])), "bucket-probes")
    hot_keys = (
        rows.groupBy(keys[0])
        .count()
        .filter(col("count") > max(_HOT_ROWS, rows.count() // _MOST_HOT_KEYS))
        .collect()
    )
    is_hot = col(keys[0]).isin([key for key, _ in hot_keys])
    key_aliases = {key: f"_table_{key}" for key in keys}
    # Compare non-bucket keys with BETWEEN, since Spark would shuffle both sides by all equi-join keys.
    conditions = (
        (
            f"{key} = {alias}"
            if key in bucket_columns
            else f"{key} BETWEEN {alias} AND {alias}"
        )
        for key, alias in key_aliases.items()
    )
    bucket_joined = rows.filter(~is_hot).join(
        table.withColumnsRenamed(key_aliases), expr(" AND ".join(conditions))
    )
    matched = bucket_joined.drop(*key_aliases.values())
    return (
        matched.union(lookup(rows.filter(is_hot), table.filter(is_hot), keys, "inner"))
        if hot_keys
        else matched
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that would use at most half the cores, ahead of expensive per-row work.

    A scan that already fills the cluster is returned unchanged, so large inputs are not shuffled. A small one
    gets only a few partitions per input split, to avoid writing many small files on a large cluster.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = df.rdd.getNumPartitions()
    return (
        df.repartition(min(num_cores, _PARTITIONS_PER_SPLIT * num_splits))
        if 0 < 2 * num_splits <= num_cores
        else df
    )


def nulls_last_sort_key(columns: Sequence[str]) -> str:
    """Return the SQL for a struct that sorts by the given columns in order, with nulls last."""
    fields = ", ".join(
        f"`{name}` IS NULL AS `{name}_is_null`, `{name}`" for name in columns
    )
    return f"struct({fields})"


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the ``order`` columns of each key's last row when sorted by them, with nulls last.

    This uses an aggregate instead of a window, so each task partially aggregates its rows before the shuffle.
    """
    grouped = rows.groupBy(*keys).agg(
        expr(f"max({nulls_last_sort_key(order)}) AS _newest"),
        *(value.alias(name) for name, value in aggregates.items()),
    )
    return grouped.select(*keys, *(f"_newest.{name}" for name in order), *aggregates)


def top_k(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    k: int,
    rank_column: str,
    ties: bool = False,
) -> DataFrame:
    """Return the top ``k`` rows per key, ranked from 1. With ``ties``, equal rows share a dense rank.

    The filter directly follows the ranking, so Spark keeps only ``k`` rows per key in each task before the
    shuffle. That optimization applies only to a small ``k``; for a larger one, rows are first limited per salted key.
    """

    def limit_per_group(df: DataFrame, *partition_columns: Column | str) -> DataFrame:
        rank = (dense_rank() if ties else row_number()).over(
            Window.partitionBy(*partition_columns).orderBy(*order)
        )
        return df.withColumn(rank_column, rank).filter(col(rank_column) <= k)

    if k > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        rows = limit_per_group(
            rows, *keys, pmod(xxhash64(struct("*").cast("string")), lit(_SALT_COUNT))
        )
    return limit_per_group(rows, *keys)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    aggregates: Mapping[str, Callable[[str], Column]],
    inclusive: bool = True,
    slice_of: Column | None = None,
) -> DataFrame:
    """Replace columns with their running ``sum`` or ``max`` per key, in the given order.

    A plain window would send all of a key's rows through one task. Instead, each slice of the ordering is its own
    window partition, seeded with one extra row holding the aggregate of the key's earlier slices. ``order`` must be
    non-null and unique within a key. Unless ``slice_of`` is given, it must start with a timestamp, sliced by minute.
    """

    def aggregate_over(window: WindowSpec) -> dict[str, Column]:
        return {name: agg_fn(name).over(window) for name, agg_fn in aggregates.items()}

    sliced = df.withColumn(
        "_slice",
        time_bucket(order[0], timedelta(minutes=1)) if slice_of is None else slice_of,
    )
    slice_aggregates = sliced.groupBy(*keys, "_slice").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregates.items())
    )
    preceding_slices_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    seeded = sliced.unionByName(
        slice_aggregates.withColumns(aggregate_over(preceding_slices_window)),
        allowMissingColumns=True,
    )
    return (
        seeded.withColumns(aggregate_over(slice_window))
        .filter(col(order[0]).isNotNull())
        .drop("_slice")
    )
