"""Test the radix tree and conversation trie against brute-force prefix enumeration, using synthetic chat turns."""

import hashlib
import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from billherald.llm.conversation_trie import (
    CHAPTER_TURNS,
    STRETCH_TURNS,
    build_trie,
    with_terminal_digests,
)
from billherald.llm.radix_tree import Layout4, Layout16, Layout48, Layout256, RadixTree
from tests.support import make_df, session_settings

COLLIDING_COLUMNS = ("key", "node", "size", "step", "depth", "parent")
SCHEMA = "conv_id long, turn long, role string, text string, " + ", ".join(
    f"{name} string" for name in COLLIDING_COLUMNS
)
COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
    "ends_sha256",
)


def make_turns_df(spark, rows):
    records = [
        dict(
            zip(("conv_id", "turn", "role", "text"), row),
            **dict.fromkeys(COLLIDING_COLUMNS, "x"),
        )
        for row in rows
    ]
    return make_df(spark, SCHEMA, records).repartition(3)


def make_trie(spark, conversations, **options):
    rows = [
        (conv_id, index, *turn)
        for conv_id, turns in conversations.items()
        for index, turn in enumerate(turns)
    ]
    conv_ids_df = make_df(
        spark, "conv_id long", [{"conv_id": conv_id} for conv_id in conversations]
    )
    return build_trie(make_turns_df(spark, rows), conv_ids_df, **options)


def collect_trie_nodes(trie):
    return sorted(map(tuple, with_terminal_digests(trie).select(*COLUMNS).collect()))


def brute_force_trie_nodes(conversations):
    ids_by_path = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_path[tuple(turns[:depth])].append(conv_id)
    child_counts = {
        path: sum(other[:-1] == path for other in ids_by_path if other)
        for path in ids_by_path
    }
    nodes = []
    for path, conv_ids in ids_by_path.items():
        subtree = [other for other in ids_by_path if other[: len(path)] == path]
        saved_tokens = sum(
            (len(ids_by_path[other]) - 1) * len(other[-1][1].encode())
            for other in subtree
            if other
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(path)
        )
        counts = (
            len(conv_ids),
            child_counts[path],
            sum(not child_counts[other] for other in subtree),
            saved_tokens,
        )
        parent_conv_id = ids_by_path[path[:-1]][0] if path else None
        nodes.append(
            (
                conv_ids[0],
                len(path),
                parent_conv_id,
                *counts,
                hashlib.sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return sorted(nodes)


def test_node_uses_smallest_layout_that_fits_children():
    tree = RadixTree()
    labels = random.Random(1).sample(range(256), 256)
    for count, label in enumerate(labels, start=1):
        tree.insert(bytes([label]) + b"a long tail", label)
        layouts = ((4, Layout4), (16, Layout16), (48, Layout48), (256, Layout256))
        assert type(tree.root.layout) is next(
            layout for capacity, layout in layouts if count <= capacity
        )
        assert [label for label, _ in tree.root.layout.branches()] == sorted(
            labels[:count]
        )
        assert [label for label in labels if tree.root.layout.find(label)] == labels[
            :count
        ]
    assert {
        (child.prefix, child.layout) for _, child in tree.root.layout.branches()
    } == {(b"a long tail", None)}


@settings(max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from([b"\0\0\0", b"\0\0\1", b"\0\xff\0", b"\xff\0\0"]),
            max_size=5,
        )
    )
)
def test_aligned_prefixes_end_on_symbol_boundaries(keys):
    tree = RadixTree()
    for index, key in enumerate(keys):
        tree.insert(b"".join(key), index)
    prefixes = sorted(
        {(), *(tuple(key[:depth]) for key in keys for depth in range(len(key) + 1))}
    )
    expected = [
        (len(p), b"".join(p[-1:]), [i for i, key in enumerate(keys) if tuple(key) == p])
        for p in prefixes
    ]
    assert [
        (depth, symbol, list(values))
        for depth, symbol, values in tree.aligned_prefixes(3)
    ] == expected


@pytest.mark.parametrize(
    ("stretch_turns", "chapter_turns"),
    [(1, CHAPTER_TURNS), (1, 1), (17, 3), (STRETCH_TURNS, CHAPTER_TURNS)],
)
def test_trie_is_independent_of_key_partitioning(spark, stretch_turns, chapter_turns):
    rng = random.Random(2)
    turns = [("user", "hi"), ("assistant", "hi"), ("user", "héllo 😀"), ("use", "rhi")]
    conversations = {
        conv_id: rng.choices(turns, [5, 2, 1, 1], k=rng.randrange(8))
        for conv_id in range(-20, 280)
    }
    conversations |= dict.fromkeys(range(950, 1100), turns[:3])
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        trie = make_trie(
            spark,
            conversations,
            stretch_turns=stretch_turns,
            chapter_turns=chapter_turns,
        )
    assert collect_trie_nodes(trie) == brute_force_trie_nodes(conversations)
    nodes = {row.node: row for row in trie.nodes.collect()}
    edges = [(row, nodes[row.parent]) for row in nodes.values() if row.depth]
    assert all(
        (row.parent_conv_id, row.depth - 1) == (parent.conv_id, parent.depth)
        for row, parent in edges
    )


def test_handles_nulls_duplicates_and_long_texts(spark):
    long_text = "long " * 1_000_000
    rows = [
        *[
            (1, 0, "user", "a"),
            (1, None, None, None),
            (2, -5, "", ""),
            (2, 7, "user", "a"),
        ],
        *[
            (3, 0, "user", "twice"),
            (3, 0, "user", "twice"),
            (None, 0, "user", "of no conversation"),
        ],
        *[
            (4, 0, "user", long_text),
            (5, 0, "user", long_text),
            (6, 0, "user", long_text + "!"),
        ],
    ]
    conversations = {
        **dict.fromkeys((1, 2), [("", ""), ("user", "a")]),
        3: [("user", "twice")] * 2,
        **dict.fromkeys((4, 5), [("user", long_text)]),
        6: [("user", long_text + "!")],
    }
    assert collect_trie_nodes(
        build_trie(make_turns_df(spark, rows))
    ) == brute_force_trie_nodes(conversations)


def test_turn_number_ties_are_broken_independently_of_row_order(spark):
    rows = [
        (conv_id, 0, "user", text)
        for conv_id, texts in enumerate(["abc", "cba", "bca"])
        for text in texts
    ]
    nodes_df = build_trie(make_turns_df(spark, rows)).nodes
    assert sorted(nodes_df.select("depth", "n_convs").collect()) == [
        (depth, 3) for depth in range(4)
    ]


@pytest.mark.parametrize(
    "conversations", [{}, {10: [], 9: []}], ids=["no conversations", "no turns"]
)
def test_handles_empty_input(spark, conversations):
    assert collect_trie_nodes(
        make_trie(spark, conversations)
    ) == brute_force_trie_nodes(conversations)


def test_duplicate_and_long_conversations_are_split_across_partitions(spark):
    duplicates_df = spark.range(60_000).selectExpr(
        "id DIV 2 AS conv_id", "id % 2 AS turn", "'user' AS role", "'same' AS text"
    )
    long_conv_df = spark.range(20_000).selectExpr(
        "-1L AS conv_id", "id AS turn", "'user' AS role", "'same' AS text"
    )
    trie = build_trie(
        duplicates_df.union(long_conv_df), size=lit(10), stretch_turns=3_000
    )
    assert trie.endings.agg(F.max(size("conv_ids"))).first()[0] <= 1_000
    nodes = collect_trie_nodes(trie)
    terminal_digest = hashlib.sha256(
        ",".join(map(str, range(30_000))).encode()
    ).hexdigest()
    assert len(nodes) == 20_001 and nodes[2] == (
        -1,
        2,
        -1,
        30_001,
        1,
        1,
        300_000,
        terminal_digest,
    )
    assert nodes[0][:7] == (-1, 0, None, 30_001, 1, 1, 600_000)
