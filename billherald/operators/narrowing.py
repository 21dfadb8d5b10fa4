"""Runtime filters that prune a large table by join key at scan time, before any shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

# Up to this size a table is cheaper to shuffle than to filter.
SMALL_TABLE_BYTES = 4 << 20
# Maximum number of keys pushed down as an IN list, which lets the source use its statistics or index.
MAX_PUSHDOWN_KEYS = 200

# Maximum number of 64-bit words per filter: 32 MB including word indexes, enough for ten million keys.
_FILTER_WORDS = 1 << 21
_BITS_PER_KEY = 6
# Six hash bits select one of a word's 64 bit positions.
_BIT_INDEX_WIDTH = 6


def bloom_word(key: Sequence[Column | str], word_count: int) -> Column:
    """Return a key's word index in a blocked Bloom filter (Putze, Sanders and Singler, 2007)."""
    return pmod(xxhash64(*key), lit(word_count))


def bloom_bits(key: Sequence[Column | str]) -> Column:
    """Return the bitmask that a key sets in its word."""
    position_hash = xxhash64(lit("places"), *key)
    masks = (
        call_function(
            "shiftleft",
            lit(1).cast("bigint"),
            shiftrightunsigned(position_hash, index * _BIT_INDEX_WIDTH)
            .bitwiseAND(2**_BIT_INDEX_WIDTH - 1)
            .cast("int"),
        )
        for index in range(_BITS_PER_KEY)
    )
    return reduce(lambda left, right: left.bitwiseOR(right), masks)


def bloom_prefilter(
    table: DataFrame, keys_df: DataFrame, key: Sequence[Column | str]
) -> DataFrame:
    """Keep rows whose ``key`` is in ``keys_df``, plus a few false positives. An exact join must still follow.

    The keys are broadcast as a Bloom filter whose size grows with the key count, up to a fixed maximum.
    Too many keys only raises the false positive rate. The key types must match on both sides.
    """
    return split_by_bloom_filter(table, keys_df, key)[0]


def bloom_prefilter_if_large(
    table: DataFrame, keys_df: DataFrame, key: Sequence[Column | str]
) -> DataFrame:
    """Apply :func:`bloom_prefilter` to a large table, and return a small table unchanged."""
    return bloom_prefilter(table, keys_df, key) if is_large(table) else table


def split_by_bloom_filter(
    table: DataFrame, keys_df: DataFrame, key: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Split a table into possible matches, which pass :func:`bloom_prefilter`, and definite non-matches."""
    word_index = bloom_word(key, _FILTER_WORDS)
    mask = bloom_bits(key)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_match = (word_index == col("_word")) & (col("_bits").bitwiseAND(mask) == mask)
    return table.join(broadcast(bloom_filter), might_match, "left_semi"), table.join(
        broadcast(bloom_filter), might_match, "left_anti"
    )


def join_sparse_matches(
    rows: DataFrame, lookup_df: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Run a ``left`` or ``left_anti`` join to a stored table with few matches. Most non-matches skip the shuffle."""
    lookup_df = lookup_df.select(join_key) if how == "left_anti" else lookup_df
    # Splitting scans the input twice, which is only worthwhile if the join would shuffle it.
    if not is_large(rows) or _is_auto_broadcast(lookup_df):
        return rows.join(lookup_df, join_key, how)
    possible_matches, non_matches = split_by_bloom_filter(
        rows, lookup_df, [col(join_key).cast(lookup_df.schema[join_key].dataType)]
    )
    return possible_matches.join(lookup_df, join_key, how).unionByName(
        non_matches, allowMissingColumns=True
    )


def prefilter_with_pushdown(
    table: DataFrame, keys_df: DataFrame, key_col: str
) -> DataFrame:
    """Push a small key set down to the source, or fall back to :func:`bloom_prefilter`.

    Pushed-down keys appear in query plans, so they should be hashes.
    """
    keys = [
        key for (key,) in keys_df.select(key_col).distinct().take(MAX_PUSHDOWN_KEYS + 1)
    ]
    return (
        table.filter(col(key_col).isin(keys))
        if len(keys) <= MAX_PUSHDOWN_KEYS
        else bloom_prefilter(table, keys_df, [key_col])
    )


def is_large(table: DataFrame) -> bool:
    """Return whether Spark's size estimate justifies prefiltering a table. An unknown size counts as large."""
    return _estimated_bytes(table) > SMALL_TABLE_BYTES


def _is_auto_broadcast(table: DataFrame) -> bool:
    """Return whether a table's estimated size is within the session's auto-broadcast join threshold."""
    return (
        _estimated_bytes(table)
        <= table.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _estimated_bytes(table: DataFrame) -> int:
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
