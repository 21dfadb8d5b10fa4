"""Tests for weighted key distribution, minimal reassignment on tree changes, and contiguous slots."""

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit

from billherald.llm.hash_tree import HashTree, Shard
from billherald.llm.queries import shard_assignments
from billherald.llm.sharding import assign_shards, plan_moves, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, assert_documents_equal, make_documents_df

KEYS = np.arange(60_000)
# Shard n is in region n // 6 and rack n // 2, with a weight from 1 to 4.
WEIGHTED_SHARDS = [
    Shard(f"region-{n // 6}", f"rack-{n // 2}", n, 1 + n % 4, 0.5 if n == 7 else 1)
    for n in range(18)
]


def with_updated_shard(shard_id, **changes):
    return [
        shard._replace(**changes) if shard.number == shard_id else shard
        for shard in WEIGHTED_SHARDS
    ]


def get_reassignments(old_shards, new_shards):
    old = HashTree(old_shards).place(KEYS)
    new = HashTree(new_shards).place(KEYS)
    return old[old != new], new[old != new]


def assert_proportional_to_weights(shard_ids, weights):
    expected = len(shard_ids) * np.array(weights) / sum(weights)
    assert np.all(
        np.abs(np.bincount(shard_ids, minlength=len(weights)) - expected)
        <= 4.5 * np.sqrt(expected)
    )


def test_placement_is_proportional_to_weight_and_order_independent():
    shard_ids = HashTree(WEIGHTED_SHARDS).place(KEYS)
    assert_proportional_to_weights(
        shard_ids, [shard.weight * shard.in_use for shard in WEIGHTED_SHARDS]
    )
    assert np.array_equal(
        HashTree(WEIGHTED_SHARDS[::-1]).place(KEYS[::-7]), shard_ids[::-7]
    )


def test_adding_shard_stays_balanced_and_moves_keys_only_to_new_shard():
    before = np.zeros(len(KEYS))
    for n_shards in range(1, 64):
        after = HashTree.of_equal_shards(n_shards).place(KEYS)
        assert np.all((after == before) | (after == n_shards - 1))
        assert_proportional_to_weights(after, [1] * n_shards)
        before = after


def test_increasing_shard_weight_moves_keys_only_into_enclosing_subtrees():
    all_in_use = with_updated_shard(7, in_use=1)
    old, new = get_reassignments(
        all_in_use, [*all_in_use[1:], all_in_use[0]._replace(weight=5)]
    )
    assert len(new) and np.all(new // 6 == 0)
    assert np.all(new[old // 6 == 0] // 2 == 0) and np.all(new[old // 2 == 0] == 0)


def test_reweighting_within_rack_keeps_keys_in_rack():
    old, new = get_reassignments(
        WEIGHTED_SHARDS,
        [
            WEIGHTED_SHARDS[0]._replace(weight=2),
            WEIGHTED_SHARDS[1]._replace(weight=1),
            *WEIGHTED_SHARDS[2:],
        ],
    )
    assert set(zip(old, new)) == {(1, 0)}


def test_draining_shard_redistributes_keys_to_all_other_shards():
    updated_shards = with_updated_shard(3, in_use=0)
    old, new = get_reassignments(WEIGHTED_SHARDS, updated_shards)
    assert set(old) == {3}
    assert_proportional_to_weights(
        new, [shard.weight * shard.in_use for shard in updated_shards]
    )


@pytest.mark.parametrize(
    "shards",
    [
        [],
        WEIGHTED_SHARDS * 2,
        with_updated_shard(0, weight=0),
        with_updated_shard(0, in_use=2),
    ],
)
def test_rejects_invalid_shard_config(shards):
    with pytest.raises(ValueError):
        HashTree(shards)


def assert_valid_manifest(rows, documents):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    expected = Counter(
        (doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in encoded
    )
    assert Counter((row.doc_id, row.size, row.text_crc32) for row in rows) == expected
    assert len({(row.doc_id, row.shard) for row in rows}) == len(
        {row.doc_id for row in rows}
    )
    row_counts = Counter(row.shard for row in rows)
    assert {(row.shard, row.slot) for row in rows} == {
        (shard, slot) for shard in row_counts for slot in range(row_counts[shard])
    }


def test_sample_table_assignments_are_valid_and_balanced(spark, data_root):
    rows = shard_assignments(spark, f"{data_root}/sf0.1").collect()
    table = pq.read_table(f"{data_root}/sf0.1/documents.parquet").to_pydict()
    assert_valid_manifest(rows, zip(table["doc_id"], table["text"]))
    assert all(row.law == "key" and row.grown_shard in (row.shard, 40) for row in rows)
    assert_proportional_to_weights([row.shard for row in rows], [1] * 40)
    assert_proportional_to_weights([row.grown_shard for row in rows], [1] * 41)


def test_edge_case_rows_round_trip_in_slot_order(spark, folder):
    documents = [
        *EDGE_CASE_ROWS,
        *((doc_id, f"text {doc_id % 3}") for doc_id in range(500)),
    ]
    tree = HashTree.of_equal_shards(7)
    manifest_df = assign_shards(
        make_documents_df(spark, documents).withColumns(
            {"shard": lit("x"), "size": lit("x")}
        ),
        tree,
    )
    rows = manifest_df.orderBy("slot").collect()
    expected_ids_by_partition = defaultdict(list)
    assert_valid_manifest(rows, documents)
    for row in rows:
        expected_ids_by_partition[
            f"region=region-0/rack=rack-{row.shard // 5}/shard={row.shard}"
        ].append(row.doc_id)

    write_shards(
        make_documents_df(spark, documents[::-1], partitions=5),
        tree,
        f"{folder}/shards",
    )
    actual_ids_by_partition = defaultdict(list)
    for file in sorted(Path(folder).rglob("*.parquet")):
        written = pq.ParquetFile(file).read()["document"].to_pylist()
        actual_ids_by_partition[str(file.parent.relative_to(f"{folder}/shards"))] += [
            document["doc_id"] for document in written
        ]
    assert actual_ids_by_partition == expected_ids_by_partition
    assert_documents_equal(
        spark, spark.read.parquet(f"{folder}/shards").select("document.*"), documents
    )
    assert {
        row.new_shard
        for row in plan_moves(manifest_df, HashTree.of_equal_shards(8)).collect()
    } == {7}


def test_assigns_unique_slots_to_duplicates_and_handles_empty_input(spark):
    skewed_df = spark.range(300_000).selectExpr(
        "id * (id % 2) AS doc_id", "'same' AS text"
    )
    tree = HashTree(WEIGHTED_SHARDS)
    shard_stats_df = (
        assign_shards(skewed_df, tree)
        .groupBy("shard")
        .agg(count("*"), count_distinct("slot"), F.max("slot") + 1)
    )
    shard_counts = [row[1:] for row in shard_stats_df.collect()]
    assert (
        all(len(set(counts)) == 1 for counts in shard_counts)
        and sum(counts[0] for counts in shard_counts) == 300_000
    )
    assert assign_shards(make_documents_df(spark, []), tree).collect() == []
