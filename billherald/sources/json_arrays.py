"""Split a JSON array into its entries in parallel, with each task reading one byte range of the file.

A task cannot tell whether its range starts inside a string, or at what nesting depth. The first pass therefore computes
each range's end state both for a start inside and outside a string, and chains the results to get the actual start
states. The second pass splits each range at the top-level commas. Only entries that span ranges need a shuffle.

This module does not validate the text. If every entry later parses as one JSON value, the file is a valid JSON array.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, expr, lit

# Pickle this module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spark's text source can split a file on any line separator, and every entry in an array of objects contains this one.
SEPARATOR = "{"

FILE_KEY_COLUMNS = ("file_name", "file_id")
RANGE_KEY_COLUMNS = (*FILE_KEY_COLUMNS, "offset")

_RANGE_SCHEMA = "file_name string, file_id bigint, offset bigint"
_END_STATES_TYPE = pa.list_(
    pa.struct([("in_string", pa.bool_()), ("depth", pa.int64())])
)
_OPENS, _CLOSES, _QUOTE, _COMMA = 1, 2, 3, 4
_TOKEN_TYPES = {
    "[": _OPENS,
    "{": _OPENS,
    "]": _CLOSES,
    "}": _CLOSES,
    '"': _QUOTE,
    ",": _COMMA,
}
_TOKEN_TYPE_BY_BYTE = bytes(_TOKEN_TYPES.get(chr(byte), 0) for byte in range(256))


class ScanState(NamedTuple):
    """Scanner state at a byte boundary."""

    in_string: bool = False
    depth: int = 0


def compute_range_start_states(lines: DataFrame) -> dict[tuple, ScanState]:
    """Return each range's start state. This collects one row per split, and the driver already lists all splits.

    ``lines`` has the ``RANGE_KEY_COLUMNS`` and the ``text`` between consecutive separators, in file order.
    """
    schema = f"{_RANGE_SCHEMA}, ends array<struct<in_string: boolean, depth: bigint>>"
    start_states = {}
    for _, ranges in groupby(
        sorted(lines.mapInArrow(_compute_range_end_states, schema).collect()),
        itemgetter(*FILE_KEY_COLUMNS),
    ):
        state = ScanState()
        for *key, end_states in ranges:
            start_states[tuple(key)], end_state = state, end_states[state.in_string]
            state = ScanState(end_state.in_string, state.depth + end_state.depth)
    return start_states


def cut_ranges(lines: DataFrame, starts: dict[tuple, ScanState]) -> DataFrame:
    """Split each range at top-level commas into ``text`` parts, indexed by ``part`` within the range.

    The first and last parts of a range are flagged ``open``: they hold a partial entry or one of the array's brackets.
    A file's first range needs no entry in ``starts``.
    """
    starts_broadcast = lines.sparkSession.sparkContext.broadcast(starts)
    return lines.mapInArrow(
        partial(_split_entry_parts, starts_broadcast),
        f"{_RANGE_SCHEMA}, part bigint, open boolean, text binary",
    )


def number_parts(parts: DataFrame) -> DataFrame:
    """Add ``place``, the array index of each part's entry, and ``last_place``, the last index in its file."""
    ranges = (
        parts.filter("open")
        .groupBy(*RANGE_KEY_COLUMNS)
        .agg(F.max("part").alias("commas"))
    )
    file_window = Window.partitionBy(*FILE_KEY_COLUMNS)
    preceding_commas = F.sum("commas").over(file_window.orderBy("offset")) - col(
        "commas"
    )
    indexed_ranges = ranges.select(
        *RANGE_KEY_COLUMNS,
        preceding_commas.alias("place"),
        F.sum("commas").over(file_window).alias("last_place"),
    )
    return parts.join(indexed_ranges, list(RANGE_KEY_COLUMNS)).withColumn(
        "place", col("place") + col("part")
    )


def merge_partial_entries(numbered_parts: DataFrame) -> DataFrame:
    """Merge open parts into complete entries and strip the array's brackets. ``text`` is null if one is missing."""
    merged_text = expr(
        "concat_ws('', sort_array(collect_list(struct(offset, string(text) AS text))).text) AS text"
    )
    merged_entries = (
        numbered_parts.filter("open")
        .groupBy(*FILE_KEY_COLUMNS, "place", "last_place")
        .agg(merged_text)
    )
    return (
        merged_entries.withColumn("text", trim_json_whitespace("text"))
        .withColumn(
            "text",
            expr(
                "IF(place > 0, text, IF(startswith(text, '['), substr(text, 2), NULL))"
            ),
        )
        .withColumn(
            "closed",
            expr("IF(endswith(text, ']'), left(text, length(text) - 1), NULL)"),
        )
        .select(
            *FILE_KEY_COLUMNS,
            "place",
            "last_place",
            expr("IF(place < last_place, text, closed) AS text"),
        )
    )


def trim_json_whitespace(text: Column | str) -> Column:
    """Trim the whitespace that JSON allows around a value."""
    return btrim(text, lit(" \t\r\n"))


def scan_block(block: bytes, start: ScanState) -> tuple[np.ndarray, ScanState]:
    """Return the byte offsets of the top-level commas in a block, and the scanner state at its end."""
    masked = block.replace(b"\\\\", b"__").replace(b'\\"', b"__")
    tokens = np.frombuffer(masked.translate(_TOKEN_TYPE_BY_BYTE), np.uint8)
    offsets = np.flatnonzero(tokens)
    tokens = tokens[offsets]
    in_string = np.logical_xor.accumulate(np.append(start.in_string, tokens == _QUOTE))
    tokens[in_string[1:]] = 0
    depths = np.cumsum(
        np.append(start.depth, (tokens == _OPENS).astype(np.int8) - (tokens == _CLOSES))
    )
    return offsets[(tokens == _COMMA) & (depths[1:] == 1)], ScanState(
        bool(in_string[-1]), int(depths[-1])
    )


def _compute_range_end_states(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for key, blocks in groupby(_iter_blocks(batches), itemgetter(0)):
        end_states = [ScanState(in_string=False), ScanState(in_string=True)]
        for _, block in blocks:
            end_states = [scan_block(block, state)[1] for state in end_states]
        yield _build_record_batch(
            key,
            ends=pa.array(
                [[state._asdict() for state in end_states]], _END_STATES_TYPE
            ),
        )


def _split_entry_parts(
    starts: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for key, blocks in groupby(_iter_blocks(batches), itemgetter(0)):
        state = starts.value[key] if key[-1] else ScanState()
        buffer = []
        part_count = 0
        for _, block in blocks:
            comma_offsets, state = scan_block(block, state)
            *parts, remainder = (
                block[start + 1 : end]
                for start, end in pairwise([-1, *comma_offsets.tolist(), len(block)])
            )
            if parts:
                parts[0], part_indices = b"".join(
                    [*buffer, parts[0]]
                ), part_count + np.arange(len(parts))
                yield _build_record_batch(
                    key, part=part_indices, open=part_indices == 0, text=parts
                )
                buffer, part_count = [], part_count + len(parts)
            buffer.append(remainder)
        yield _build_record_batch(
            key, part=[part_count], open=[True], text=[b"".join(buffer)]
        )


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple, bytes]]:
    """Yield (range key, block) pairs with the separators restored, so no block starts inside an escape sequence."""
    separator, previous_key = SEPARATOR.encode(), None
    for batch in filter(len, batches):
        key_columns, lines = batch.select(RANGE_KEY_COLUMNS).columns, batch[
            "text"
        ].to_numpy(zero_copy_only=False)
        key_changed = np.any(
            [pc.not_equal(column[1:], column[:-1]) for column in key_columns], axis=0
        )
        for start, end in pairwise([0, *(np.flatnonzero(key_changed) + 1), len(batch)]):
            key = tuple(column[start].as_py() for column in key_columns)
            is_file_start = key != previous_key and key[-1] == 0
            yield key, separator.join(
                lines[start:end] if is_file_start else [b"", *lines[start:end]]
            )
            previous_key = key


def _build_record_batch(key: tuple, **columns: Sequence) -> pa.RecordBatch:
    (num_rows,) = set(map(len, columns.values()))
    return pa.RecordBatch.from_pydict(
        {
            name: pa.repeat(value, num_rows)
            for name, value in zip(RANGE_KEY_COLUMNS, key)
        }
        | columns
    )
