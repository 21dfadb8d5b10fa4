"""Aggregations and joins over n-grams packed into binary rows.

A corpus has about as many n-grams as words, so shuffling one row per n-gram would move several times the size of
the text. Instead, each row is a compressed, columnar *chunk* holding all n-grams that one block of text has for one
*shard*. N-grams are assigned to shards by hash and deduplicated within each block, so frequent words or passages
cannot skew a shard. Spark shuffles, sorts and stores the rows, and a task keeps one shard in memory at a time.

A block is split into at most ``FAN_OUT`` chunks; otherwise chunks would shrink to single n-grams on a large corpus.
With more shards than that, a chunk is first routed to a shard range, where it is batched with chunks from other
blocks and split again into narrower ranges. Three such hops can address 16 million shards.

``keys`` is always a matrix with a row per word position and a column per n-gram; ``values`` has a row per measure.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, monotonically_increasing_id

from billherald.llm.batches import Record, map_records
from billherald.llm.words import hash_columns, is_run_start
from billherald.session import materialize

SHARD_CHUNK_SCHEMA = "shard int, keys binary, values binary"
FAN_OUT = 256

_REQUEST_SCHEMA = "table int, shard int, block long, keys binary"
_RESPONSE_SCHEMA = "block long, table int, part int, found binary"
_HEADER_FORMAT = "<cHII"
_NGRAMS_PER_BUNDLE = 1_000_000
# Fixed memory overhead per chunk, measured in n-grams.
_CHUNK_OVERHEAD = 16
_MAX_TASKS = 1 << 17


class ShardedTable(NamedTuple):
    """Numeric measures keyed by n-gram, with one ``SHARD_CHUNK_SCHEMA`` row per non-empty shard."""

    rows: DataFrame
    shards: int
    measures: tuple[str, ...]


def pack(matrix: np.ndarray) -> bytes:
    """Serialize and compress a matrix of 8-byte numbers, split into byte planes so that small values compress well.

    Negative integers are hashes, which would break up the runs of zeros. They are stored separately, leaving a sign bit.
    """
    n_rows, n_columns = matrix.shape
    hashes = np.empty(0, np.int64)
    if matrix.dtype.kind == "i" and (is_hash := matrix < 0).any():
        hashes = matrix[is_hash]
        matrix = np.where(is_hash, np.iinfo(np.int64).min, matrix)
    planes = (
        np.ascontiguousarray(matrix)
        .view(np.uint8)
        .reshape(n_rows, n_columns, 8)
        .transpose(0, 2, 1)
    )
    header = struct.pack(
        _HEADER_FORMAT, matrix.dtype.kind.encode(), n_rows, n_columns, len(hashes)
    )
    return header + hashes.tobytes() + zstandard.compress(planes.ravel(), 1)


def unpack(packed: bytes) -> np.ndarray:
    """Deserialize a matrix produced by :func:`pack`."""
    kind, n_rows, n_columns, n_hashes = struct.unpack_from(_HEADER_FORMAT, packed)
    hashes = np.frombuffer(
        packed, np.int64, n_hashes, start := struct.calcsize(_HEADER_FORMAT)
    )
    planes = np.frombuffer(
        zstandard.decompress(packed[start + hashes.nbytes :]), np.uint8
    ).reshape(n_rows, 8, n_columns)
    matrix = (
        np.stack(list(planes.transpose(1, 0, 2)), axis=-1)
        .view(f"{kind.decode()}8")
        .reshape(n_rows, n_columns)
    )
    if n_hashes:
        matrix[matrix < 0] = hashes
    return matrix


class _Routing:
    """Deduplicated ``keys`` grouped by shard range. ``places`` maps each input key to its deduplicated index."""

    def __init__(self, keys: np.ndarray, n_shards: int, range_width: int):
        codes, hashes = pd.factorize(hash_columns(keys, keys.shape[1]))
        occurrence = np.empty(len(hashes), np.int32)
        occurrence[codes] = np.arange(len(codes), dtype=np.int32)
        shard = ((hashes & 0xFFFFFFFF) * n_shards >> 32) // range_width
        # Sort n-grams by first word within each shard so that it compresses well. Sorting integers with their index
        # packed into the low bits is several times faster than argsort.
        first_word = keys[0].take(occurrence).clip(0, (1 << 21) - 1) if len(keys) else 0
        order = (
            np.sort(
                (shard - shard.min()) << 52 | first_word << 31 | np.arange(len(hashes))
            )
            & 0x7FFFFFFF
        )
        ranks = np.empty(len(order), np.int32)
        ranks[order] = np.arange(len(order), dtype=np.int32)
        self.keys = keys.take(occurrence[order], 1)
        self.places = ranks.take(codes)
        self._shard = shard.take(order)

    def spans(self) -> Iterator[tuple[int, slice]]:
        starts = np.flatnonzero(is_run_start(self._shard)).tolist()
        for start, end in zip(starts, [*starts[1:], len(self._shard)]):
            yield int(self._shard[start]), slice(start, end)

    def sums(self, values: np.ndarray) -> np.ndarray:
        return np.array(
            [
                np.bincount(self.places, measure, self.keys.shape[1])
                for measure in values
            ],
            values.dtype,
        )


def scatter(
    keys: np.ndarray, values: Sequence[np.ndarray], n_shards: int, hop: int = 0
) -> Iterator[Record]:
    """Sum values by key and yield one ``SHARD_CHUNK_SCHEMA`` row per destination shard range for the given hop."""
    routing = _Routing(keys, n_shards, _range_widths(n_shards)[hop])
    sums = routing.sums(np.array(values))
    for shard, span in routing.spans():
        yield {
            "shard": shard,
            "keys": pack(routing.keys[:, span]),
            "values": pack(sums[:, span]),
        }


def sum_by_key(
    chunks: DataFrame,
    n_shards: int,
    measures: Sequence[str],
    finalize: Callable[..., Sequence[np.ndarray]] = lambda *sums: sums,
) -> ShardedTable:
    """Merge the partial sums from :func:`scatter`. ``finalize`` converts each n-gram's sums into its ``measures``."""

    def forward_chunks(records: Iterator[Record], hop: int) -> Iterator[Record]:
        for _, group in groupby(records, itemgetter("shard")):
            for batch in _batch_chunks(group):
                yield from scatter(
                    _concat_chunks(batch, "keys"),
                    _concat_chunks(batch, "values"),
                    n_shards,
                    hop,
                )

    def aggregate_shards(records: Iterator[Record]) -> Iterator[Record]:
        for shard, group in groupby(records, itemgetter("shard")):
            keys, sums = [], []
            for batch in _batch_chunks(group):
                routing = _Routing(
                    np.hstack([*keys, _concat_chunks(batch, "keys")]), 1, 1
                )
                keys = [routing.keys]
                sums = [
                    routing.sums(np.hstack([*sums, _concat_chunks(batch, "values")]))
                ]
            yield {
                "shard": shard,
                "keys": pack(keys[0]),
                "values": pack(np.array(finalize(*sums[0]))),
            }

    for hop in range(1, len(_range_widths(n_shards))):
        chunks = map_records(
            _partition_by_shard_range(chunks, "shard"),
            partial(forward_chunks, hop=hop),
            SHARD_CHUNK_SCHEMA,
        )
    by_shard = _partition_by_shard(chunks, n_shards).sortWithinPartitions("shard")
    return ShardedTable(
        map_records(by_shard, aggregate_shards, SHARD_CHUNK_SCHEMA),
        n_shards,
        tuple(measures),
    )


def store(table: ShardedTable, write: Callable[..., DataFrame]) -> ShardedTable:
    """Write a table to shared storage, partitioned by shard range, using a function such as ``materialize``."""
    with_range = table.rows.withColumn(
        "shard_range", expr(f"shard div {_range_widths(table.shards)[0]}")
    )
    return table._replace(
        rows=write(with_range, "ngram-table", "shard_range").drop("shard_range")
    )


def regroup(
    table: ShardedTable,
    rekey: Callable[..., tuple[np.ndarray, Sequence[np.ndarray]]],
    measures: Sequence[str],
    finalize: Callable[..., Sequence[np.ndarray]] = lambda *sums: sums,
) -> ShardedTable:
    """Re-aggregate a table by new keys. ``rekey`` maps keys and their measures to new keys and the values to sum."""
    n_shards = table.shards

    def rekey_chunks(records: Iterator[Record]) -> Iterator[Record]:
        for record in records:
            yield from scatter(
                *rekey(unpack(record["keys"]), *unpack(record["values"])), n_shards
            )

    return sum_by_key(
        map_records(table.rows, rekey_chunks, SHARD_CHUNK_SCHEMA),
        n_shards,
        measures,
        finalize,
    )


def join_blocks(
    blocks: DataFrame,
    tables: Sequence[ShardedTable],
    get_join_keys: Callable[[Record], Sequence[np.ndarray]],
    build_rows: Callable[[Record, list[dict[str, np.ndarray]]], Iterable[Record]],
    schema: str,
) -> DataFrame:
    """Left-join each block's n-grams to identically sharded tables, filling in zeros for unmatched keys.

    ``blocks`` must be materialized and have a unique ``block`` ID per row. ``get_join_keys`` returns a block's keys
    for each table. The distinct keys are sent to their shards, and the values return along the same route.
    ``build_rows`` then receives the block and each table's measures, in join key order, and produces the output rows.
    """
    measures = [table.measures for table in tables]

    def build_with_named_measures(
        block: Record, joined: list[np.ndarray]
    ) -> Iterable[Record]:
        return build_rows(
            block, [dict(zip(names, values)) for names, values in zip(measures, joined)]
        )

    return _join_one_hop(
        blocks,
        tables,
        lambda block: dict(enumerate(get_join_keys(block))),
        build_with_named_measures,
        schema,
        hop=0,
    )


def _join_one_hop(
    blocks: DataFrame,
    tables: Sequence[ShardedTable],
    get_join_keys: Callable[[Record], Mapping[int, np.ndarray]],
    build_rows: Callable[[Record, list[np.ndarray]], Iterable[Record]],
    schema: str,
    hop: int,
) -> DataFrame:
    """Run one hop of :func:`join_blocks`. Responses omit the keys because a block's routing order is deterministic."""
    n_shards = tables[0].shards
    range_width = _range_widths(n_shards)[hop]

    def build_requests(records: Iterator[Record]) -> Iterator[Record]:
        for block in records:
            for table, keys in get_join_keys(block).items():
                routing = _Routing(keys, n_shards, range_width)
                for shard, span in routing.spans():
                    yield {
                        "table": table,
                        "shard": shard,
                        "block": block["block"],
                        "keys": pack(routing.keys[:, span]),
                    }

    def merge_responses(records: Iterator[Record]) -> Iterator[Record]:
        for _, (block, *block_responses) in groupby(records, itemgetter("block")):
            by_table = zip(
                groupby(block_responses, itemgetter("table")),
                get_join_keys(block).values(),
                strict=True,
            )
            joined = [
                _concat_chunks(group, "found").take(
                    _Routing(keys, n_shards, range_width).places, 1
                )
                for (_, group), keys in by_table
            ]
            yield from build_rows(block, joined)

    requests = map_records(blocks, build_requests, _REQUEST_SCHEMA)
    responses = (
        _serve_requests(requests, tables)
        if range_width == 1
        else _forward_requests(requests, tables, hop + 1)
    )
    # Nulls sort first, so each block row precedes its responses.
    by_block = blocks.unionByName(responses, allowMissingColumns=True).repartition(
        min(n_shards, _MAX_TASKS), "block"
    )
    return map_records(
        by_block.sortWithinPartitions("block", "table", "part"), merge_responses, schema
    )


def _serve_requests(requests: DataFrame, tables: Sequence[ShardedTable]) -> DataFrame:
    """Co-partition requests with their shards and look up the keys. Each shard's row sorts before its requests."""
    measure_counts = [len(table.measures) for table in tables]

    def look_up_keys(records: Iterator[Record]) -> Iterator[Record]:
        for (table, shard), group in groupby(records, itemgetter("table", "shard")):
            # Unmatched keys get index -1, which selects the trailing column of zeros.
            index = pd.Index([], np.int64)
            values = np.zeros((measure_counts[table], 1), np.int64)
            for record in group:
                keys = unpack(record["keys"])
                hashes = hash_columns(keys, keys.shape[1])
                if record["block"] is None:
                    index = pd.Index(hashes)
                    values = np.hstack([unpack(record["values"]), values])
                else:
                    joined = values.take(index.get_indexer(hashes), 1)
                    yield {
                        "block": record["block"],
                        "table": table,
                        "part": shard,
                        "found": pack(joined),
                    }

    table_rows = reduce(
        DataFrame.union,
        (table.rows.withColumn("table", lit(i)) for i, table in enumerate(tables)),
    )
    by_shard = _partition_by_shard(
        table_rows.unionByName(requests, allowMissingColumns=True), tables[0].shards
    )
    return map_records(
        by_shard.sortWithinPartitions("table", "shard", "block"),
        look_up_keys,
        _RESPONSE_SCHEMA,
    )


def _forward_requests(
    requests: DataFrame, tables: Sequence[ShardedTable], hop: int
) -> DataFrame:
    """Resolve requests to shard ranges by batching them and treating each batch as a block in the next hop."""

    def batch_requests(records: Iterator[Record]) -> Iterator[Record]:
        for (table, shard), group in groupby(records, itemgetter("table", "shard")):
            for batch in _batch_chunks(group):
                requesters = [
                    (request["block"], _count_packed_ngrams(request["keys"]))
                    for request in batch
                ]
                yield {
                    "of_table": table,
                    "of_range": shard,
                    "askers": requesters,
                    "keys": pack(_concat_chunks(batch, "keys")),
                }

    def split_responses(batch: Record, joined: list[np.ndarray]) -> Iterator[Record]:
        ends = np.cumsum([requester["ngrams"] for requester in batch["askers"]])
        for requester, values in zip(batch["askers"], np.hsplit(joined[0], ends)):
            yield {
                "block": requester["block"],
                "table": batch["of_table"],
                "part": batch["of_range"],
                "found": pack(values),
            }

    schema = "of_table int, of_range int, askers array<struct<block: long, ngrams: int>>, keys binary"
    batches = map_records(
        _partition_by_shard_range(requests, "table", "shard"), batch_requests, schema
    )
    blocks = materialize(
        batches.withColumn("block", monotonically_increasing_id()), "bundles"
    )
    return _join_one_hop(
        blocks,
        tables,
        lambda batch: {batch["of_table"]: unpack(batch["keys"])},
        split_responses,
        _RESPONSE_SCHEMA,
        hop,
    )


def _range_widths(n_shards: int) -> list[int]:
    """Return the number of shards per range at each hop. The last width is always 1."""
    widths = [1]
    while widths[0] * FAN_OUT < n_shards:
        widths.insert(0, widths[0] * FAN_OUT)
    return widths


def _partition_by_shard_range(chunks: DataFrame, *columns: str) -> DataFrame:
    """Rebalance and sort chunks by shard range. Spark may split a large range across multiple tasks."""
    return chunks.hint("rebalance", *columns).sortWithinPartitions(*columns)


def _partition_by_shard(chunks: DataFrame, n_shards: int) -> DataFrame:
    n_partitions = min(n_shards, _MAX_TASKS)
    return chunks.repartitionById(
        n_partitions, expr(f"int(bigint(shard) * {n_partitions} div {n_shards})")
    )


def _batch_chunks(chunks: Iterable[Record]) -> Iterator[list[Record]]:
    batch, batch_size = [], 0
    for chunk in chunks:
        if batch_size >= _NGRAMS_PER_BUNDLE:
            yield batch
            batch, batch_size = [], 0
        batch.append(chunk)
        batch_size += _count_packed_ngrams(chunk["keys"]) + _CHUNK_OVERHEAD
    yield batch


def _count_packed_ngrams(packed: bytes) -> int:
    return struct.unpack_from(_HEADER_FORMAT, packed)[2]


def _concat_chunks(chunks: Iterable[Record], column: str) -> np.ndarray:
    return np.hstack([unpack(chunk[column]) for chunk in chunks])
