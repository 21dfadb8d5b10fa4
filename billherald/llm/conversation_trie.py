"""Build a prefix trie of conversations and compute the savings from storing or encoding each shared prefix once.

Each turn is encoded as a 16-byte id, and a key is the concatenation of a conversation's turn ids, so no text is
shuffled. The keys are sorted and split into bounded *chunks* (see ``stretch_turns``), each loaded into an adaptive
radix tree. This avoids skew: a common first turn or a heavily duplicated conversation is spread across many tasks.

Keys that share a prefix are contiguous in sort order, so only *boundary nodes*, those on the paths to a chunk's first
and last key, can span chunks. These few are merged afterwards; all other nodes are final when they are written.

Very long conversations are split into *segments* (see ``chapter_turns`` and the ``chapter`` column), each with its own
key. The key is prefixed with the id of the segment's start node, so segments with the same start node form a separate
trie. Those tries are aggregated first, and their totals are propagated upwards through their minimum ``conv_id``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    desc,
    first,
    greatest,
    isnull,
    lag,
    length,
    lit,
    lpad,
    octet_length,
    row_number,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
)

from billherald.llm.batches import Record, map_records
from billherald.llm.documents import sanitize_text
from billherald.llm.radix_tree import RadixTree
from billherald.operators.skew import lookup, with_running_aggregates
from billherald.session import materialize, scratch_scope

# A turn id is a big-endian integer: a digest of the turn's position, role and text, followed by its size. A node id
# is the XOR of the digests on its path.
DIGEST_BYTES, SIZE_BYTES = 12, 4
TURN_ID_BYTES = DIGEST_BYTES + SIZE_BYTES

STRETCH_TURNS, CHAPTER_TURNS = 100_000, 1024

# In Spark, a digest is stored as two long columns.
_HALF_COLUMNS = ("upper", "lower")
_COUNT_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens", "later_children")
_CONTINUATION_COLUMNS = ("later_children", "later_leaves", "later_tokens")
_PARTIAL_NODE_SCHEMA = f"""
    node binary, parent binary, chapter long, depth long, size long, conv_id long, parent_conv_id long,
    {", ".join(f"{name} long" for name in _COUNT_COLUMNS)}, ending array<long>, rim_of long
"""


class PrefixTrie(NamedTuple):
    """A trie in which each node is a distinct prefix of turns and covers the conversations that start with it.

    ``nodes`` has one row per node: the ``node`` and ``parent`` ids; ``depth`` in turns and the last turn's ``size``;
    ``conv_id`` and ``parent_conv_id``, the minimum conversation id of the node and of its parent; ``n_convs`` and
    ``n_children``; and two subtree totals that include the node itself, ``n_leaves`` and ``saved_tokens``, the sum of
    ``size * (n_convs - 1)``. The root has depth 0, size 0 and a null parent.

    ``endings`` lists the conversations that end at each ``node`` as ascending ``conv_ids``. Long lists are split
    across rows with non-overlapping id ranges.
    """

    nodes: DataFrame
    endings: DataFrame


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    size: Column | None = None,
    stretch_turns: int = STRETCH_TURNS,
    chapter_turns: int = CHAPTER_TURNS,
) -> PrefixTrie:
    """Build a prefix trie from ``turns``, with columns ``conv_id``, ``turn`` (the turn number), ``role`` and ``text``.

    ``conv_ids`` may list additional conversations, which have no turns and end at the root. ``size`` gives the size of
    a turn, such as a token count column, and defaults to the text's UTF-8 byte length. ``stretch_turns`` (turns per
    chunk) and ``chapter_turns`` (turns per segment) bound task memory and do not affect the result.

    Null roles and texts are treated as empty, and texts are never truncated. Null turn numbers sort first. Rows with
    the same turn number, including duplicates, are separate turns ordered by hash. Rows with a null ``conv_id`` are
    dropped and extra columns are ignored. If there are no conversations, the trie is empty and has no root.
    """
    build_partial_nodes = partial(
        _build_partial_nodes, stretch_turns=stretch_turns, chapter_turns=chapter_turns
    )
    with scratch_scope(turns.sparkSession) as persist_result:
        indexed_turns = _index_turns(
            turns, conv_ids, octet_length(sanitize_text()) if size is None else size
        )
        segments = materialize(
            _split_into_segments(indexed_turns, chapter_turns), "chapters"
        )
        keys = segments.withColumns(dict.fromkeys(_CONTINUATION_COLUMNS, lit(0)))
        if not (continuations := keys.filter("chapter > 0")).isEmpty():
            totals = _aggregate_continuations(
                continuations,
                _merge_partial_nodes(
                    materialize(build_partial_nodes(continuations), "later-pieces")
                ),
            )
            keys = segments.join(totals, ["conv_id", "chapter"], "left").fillna(0)
        partial_nodes = persist_result(build_partial_nodes(keys), "trie-pieces")
    # Drop the roots of continuation segments, which duplicate the last node of the previous segment.
    deduplicated = _merge_partial_nodes(partial_nodes).filter(
        "chapter = 0 OR parent IS NOT NULL"
    )
    depth = F.expr(f"chapter * {chapter_turns} + depth")
    n_children = F.expr("n_children + later_children")
    nodes = deduplicated.withColumns({"depth": depth, "n_children": n_children}).drop(
        "chapter", "later_children"
    )
    return PrefixTrie(
        nodes,
        partial_nodes.filter("size(ending) > 0").selectExpr(
            "node", "ending AS conv_ids"
        ),
    )


def with_terminal_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a hash of the sorted, comma-separated decimal ids that end at each node.

    SHA-256 cannot be partially aggregated, so a node's id lists are streamed in order, with one in memory at a time.
    """

    def hash_conv_ids(records: Iterator[Record]) -> Iterator[Record]:
        for node, group in groupby(records, itemgetter("node")):
            hasher = hashlib.sha256(next(group)["ids"].encode())
            for record in group:
                hasher.update(f",{record['ids']}".encode())
            yield {"node": node, "ends_sha256": hasher.hexdigest()}

    serialized_ids = trie.endings.selectExpr(
        "node", "conv_ids[0] AS first", "concat_ws(',', conv_ids) AS ids"
    )
    sorted_ids = serialized_ids.repartition("node").sortWithinPartitions(
        "node", "first"
    )
    digests = map_records(sorted_ids, hash_conv_ids, "node binary, ends_sha256 string")
    return trie.nodes.join(digests, "node", "left").fillna(
        {"ends_sha256": hashlib.sha256().hexdigest()}
    )


def _index_turns(
    turns: DataFrame, conv_ids: DataFrame | None, size: Column
) -> DataFrame:
    """Return each turn's ``content`` hash, ``size`` and 1-based ``place``, plus an end marker row per conversation."""
    role = sanitize_text("role")
    conv_id = col("conv_id").cast("long")
    content_hash = unhex(
        substring(sha2(concat_ws(":", length(role), role, sanitize_text()), 256), 1, 32)
    )
    turn_columns = (
        content_hash.alias("content"),
        greatest(size.cast("int"), lit(0)).alias("size"),
    )
    hashed = materialize(
        turns.select(conv_id, col("turn").cast("long"), *turn_columns), "turn-hashes"
    )
    all_ids = (
        hashed.select("conv_id")
        if conv_ids is None
        else hashed.select("conv_id").union(conv_ids.select(conv_id))
    )
    rows = hashed.unionByName(all_ids.distinct(), allowMissingColumns=True).filter(
        "conv_id IS NOT NULL"
    )
    flagged = rows.withColumns({"is_end": isnull("content"), "place": lit(1)})
    turn_bucket = struct("is_end", F.expr(f"turn div {CHAPTER_TURNS}"))
    return with_running_aggregates(
        flagged,
        ["conv_id"],
        ["is_end", "turn", "content", "size"],
        {"place": F.sum},
        slice_of=turn_bucket,
    )


def _split_into_segments(indexed_turns: DataFrame, chapter_turns: int) -> DataFrame:
    """Split each conversation into segments and build their keys. Only the last segment is partial, possibly empty."""

    def encode_symbol(suffix_column: str) -> Column:
        hex_widths = [
            *((half, DIGEST_BYTES) for half in _HALF_COLUMNS),
            (suffix_column, 2 * SIZE_BYTES),
        ]
        return concat(*(lpad(F.hex(name), width, "0") for name, width in hex_widths))

    digest = sha2(concat("content", col("place").cast("string").cast("binary")), 256)
    digest_halves = {
        half: conv(
            substring(digest, 1 + index * DIGEST_BYTES, DIGEST_BYTES), 16, 10
        ).cast("long")
        for index, half in enumerate(_HALF_COLUMNS)
    }
    by_segment = indexed_turns.withColumns(digest_halves).groupBy(
        "conv_id", F.expr(f"(place - 1) div {chapter_turns} AS chapter")
    )
    ordered_ids = concat_ws(
        "",
        sort_array(collect_list(struct("place", encode_symbol("size").alias("id"))))[
            "id"
        ],
    )
    xor_aggregates = (
        coalesce(bit_xor(half), lit(0)).alias(half) for half in _HALF_COLUMNS
    )
    segments = by_segment.agg(unhex(ordered_ids).alias("ids"), *xor_aggregates)
    running_window = Window.partitionBy("conv_id").orderBy("chapter")
    with_start_node = segments.withColumns(
        {
            half: bit_xor(half).over(running_window).bitwiseXOR(col(half))
            for half in _HALF_COLUMNS
        }
    )
    return with_start_node.select(
        "conv_id",
        "chapter",
        concat(unhex(encode_symbol("chapter")), "ids").alias("key"),
    )


def _aggregate_continuations(
    continuations: DataFrame, continuation_nodes: DataFrame
) -> DataFrame:
    """Roll up each continuation trie's totals to the earlier segments of its minimum ``conv_id``."""
    join_keys = ["conv_id", "chapter"]
    with_roots = continuations.select(join_keys).join(
        continuation_nodes.filter("parent IS NULL"), join_keys, "left"
    )
    suffix_window = Window.partitionBy("conv_id").orderBy(desc("chapter"))
    # A trie's start node is already counted as one leaf of the previous segment.
    totals = (
        col("n_children"),
        *(
            F.sum(F.expr(expr)).over(suffix_window)
            for expr in ("n_leaves - 1", "saved_tokens")
        ),
    )
    return with_roots.select("conv_id", F.expr("chapter - 1 AS chapter"), *totals).toDF(
        *join_keys, *_CONTINUATION_COLUMNS
    )


def _build_partial_nodes(
    keys: DataFrame, stretch_turns: int, chapter_turns: int
) -> DataFrame:
    def process_partition(segments: Iterator[Record]) -> Iterator[Record]:
        for chunk_index, tree in enumerate(_build_chunk_trees(segments, stretch_turns)):
            yield from _tree_to_partial_nodes(
                tree, TaskContext.get().partitionId() << 32 | chunk_index, chapter_turns
            )

    sorted_keys = keys.repartitionByRange("key", "conv_id").sortWithinPartitions(
        "key", "conv_id"
    )
    return map_records(sorted_keys, process_partition, _PARTIAL_NODE_SCHEMA)


def _build_chunk_trees(
    segments: Iterable[Record], stretch_turns: int
) -> Iterator[RadixTree]:
    tree, n_symbols = RadixTree(), 0
    for segment in segments:
        tree.insert(key := segment.pop("key"), segment)
        n_symbols += len(key) // TURN_ID_BYTES
        if n_symbols >= stretch_turns:
            yield tree
            tree, n_symbols = RadixTree(), 0
    if n_symbols:
        yield tree


def _tree_to_partial_nodes(
    tree: RadixTree, chunk_id: int, chapter_turns: int
) -> list[Record]:
    """Return a chunk's partial nodes. Boundary nodes get ``rim_of``; their children get a null ``parent_conv_id``."""
    nodes = []
    parents = []
    path = []
    on_first_path = True
    for n_symbols, symbol, segments in islice(
        tree.aligned_prefixes(TURN_ID_BYTES), 1, None
    ):
        del path[n_symbols - 1 :]
        parent = path[-1] if path else None
        conv_ids = [segment["conv_id"] for segment in segments]
        later_children, later_leaves, later_tokens = (
            sum(map(itemgetter(name), segments)) for name in _CONTINUATION_COLUMNS
        )
        node = _get_node_position(parent, symbol) | {
            "conv_id": min(conv_ids, default=float("inf")),
            "n_convs": len(conv_ids),
            "n_children": 0,
            "n_leaves": later_leaves,
            "saved_tokens": later_tokens,
            "later_children": later_children,
            "ending": conv_ids if len(path) < chapter_turns else [],
            "rim_of": chunk_id if on_first_path else None,
        }
        on_first_path = on_first_path and not segments
        nodes.append(node)
        parents.append(parent)
        path.append(node)
    for node in path:
        node["rim_of"] = chunk_id
    _accumulate_subtree_totals(nodes, parents)
    for node, parent in zip(nodes, parents):
        node["parent_conv_id"] = (
            parent["conv_id"] if parent and parent["rim_of"] is None else None
        )
    return nodes


def _get_node_position(parent: Record | None, symbol: bytes) -> Record:
    """Decode a node's position. A key's first symbol holds its start node and segment index; the rest are turn ids."""
    digest = symbol[:DIGEST_BYTES]
    suffix = int.from_bytes(symbol[DIGEST_BYTES:])
    if not parent:
        return dict(node=digest, parent=None, chapter=suffix, depth=0, size=0)
    node_id = (int.from_bytes(parent["node"]) ^ int.from_bytes(digest)).to_bytes(
        DIGEST_BYTES
    )
    return dict(
        node=node_id,
        parent=parent["node"],
        chapter=parent["chapter"],
        depth=parent["depth"] + 1,
        size=suffix,
    )


def _accumulate_subtree_totals(
    nodes: list[Record], parents: list[Record | None]
) -> None:
    """Accumulate totals in place. Nodes are in preorder, so iterating in reverse finalizes children before parents."""
    for node, parent in zip(reversed(nodes), reversed(parents)):
        node["n_leaves"] += not node["n_children"]
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        if parent:
            parent["conv_id"] = min(parent["conv_id"], node["conv_id"])
            parent["n_children"] += 1
            for name in ("n_convs", "n_leaves", "saved_tokens"):
                parent[name] += node[name]


def _merge_partial_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Merge partial nodes into one row per node and segment, and fill in ``parent_conv_id``."""
    boundary = _merge_boundary_nodes(partial_nodes.filter("rim_of IS NOT NULL"))
    interior = partial_nodes.filter("rim_of IS NULL").drop("ending", "rim_of")
    unresolved = boundary.unionByName(
        interior.filter("parent_conv_id IS NULL").drop("parent_conv_id")
    )
    parents = boundary.selectExpr(
        "node AS parent", "chapter", "conv_id AS parent_conv_id"
    )
    return interior.filter("parent_conv_id IS NOT NULL").unionByName(
        lookup(unresolved, parents, ["parent", "chapter"])
    )


def _merge_boundary_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Aggregate to one row per boundary node without double-counting the prefix that adjacent chunks share.

    The later chunk subtracts the shared prefix's edges, and one leaf if the prefix ended at a leaf of the previous
    chunk. It also adds the prefix's size to ``saved_tokens``, since its first conversation reuses those turns. A node
    has at most one partial row per chunk, so the window partitions are small.
    """
    previous_children = lag("n_children").over(
        Window.partitionBy("node", "chapter").orderBy("rim_of")
    )
    is_shared = col("children_before").isNotNull()
    bottom_up_window = Window.partitionBy("rim_of", is_shared).orderBy(desc("depth"))
    corrections = {
        "n_children": -(row_number().over(bottom_up_window) > 1).cast("long"),
        "n_leaves": -(first("children_before").over(bottom_up_window) == 0).cast(
            "long"
        ),
        "saved_tokens": F.sum("size").over(bottom_up_window),
    }
    corrected = partial_nodes.withColumn(
        "children_before", previous_children
    ).withColumns(
        {
            name: col(name) + when(is_shared, delta).otherwise(0)
            for name, delta in corrections.items()
        }
    )
    sums = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    return corrected.groupBy("node", "parent", "chapter", "depth", "size").agg(
        F.min("conv_id").alias("conv_id"), *sums
    )
