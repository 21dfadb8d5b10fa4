"""Stored tables tolerate interrupted and replayed writes without losing data."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from billherald.session import (
    run_concurrently,
    list_paths,
    materialize,
    scratch_folder,
    scratch_scope,
)
from billherald.sources.tables import DayTable, KeyedTable, LoadTable, bucket_for_key
from tests.fake_service import stopped_at
from tests.support import make_df


def sums(rows):
    return rows.groupBy("id").agg(F.sum("amount").alias("amount"))


def test_append_is_atomic_and_idempotent(spark, folder):
    table = LoadTable(spark, f"{folder}/table", "id bigint")
    assert table.read().count() == 0
    with stopped_at("table", published=False):
        table.append("run/1: *, [x]", spark.range(5))
    assert table.loads() == [] and table.read().count() == 0
    table.append("run/1: *, [x]", spark.range(3))
    assert table.append("run/1: *, [x]", spark.range(100)).count() == 3
    table.append("2", spark.range(0))
    assert table.loads() == ["2", "run/1: *, [x]"]
    assert (
        LoadTable(spark, f"{folder}/table").read().count()
        == spark.read.parquet(f"{folder}/table").count()
        == 3
    )


def test_read_raises_without_schema_or_loads(spark, folder):
    with pytest.raises(FileNotFoundError):
        LoadTable(spark, folder).read()


def test_merge_is_idempotent_across_snapshots_and_restarts(spark, folder):
    for load_number in (1, 2, 2, 3, 4, 1, 5):
        table = KeyedTable(spark, folder, sums, snapshot_every=2)
        table.merge(
            f"load_{load_number}", spark.range(load_number).withColumn("amount", lit(1))
        )
    assert dict(table.read().collect()) == {0: 5, 1: 4, 2: 3, 3: 2, 4: 1}
    assert dict(table.read(spark.range(1, 2)).collect()) == {1: 4}
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 2


def test_small_batch_reads_and_rewrites_only_affected_partition(spark, folder):
    table = KeyedTable(
        spark, folder, sums, snapshot_every=1, partition=bucket_for_key("id", 16)
    )
    table.merge("large", spark.range(50_000).withColumn("amount", lit(1)))
    files_before = set(Path(folder, "snapshots").rglob("*.parquet"))
    table.merge("small", spark.range(7, 8).withColumn("amount", lit(1)))
    (rewritten_file,) = set(Path(folder, "snapshots").rglob("*.parquet")) - files_before
    key_df = table.read(spark.range(7, 8))
    assert len(files_before) == 16 and [
        Path(file).name for file in key_df.inputFiles()
    ] == [rewritten_file.name]
    assert key_df.collect() == [(7, 2)] and table.read().agg(
        count("*"), F.sum("amount")
    ).first() == (50_000, 50_001)


@pytest.mark.parametrize("part", ["changes", "snapshots"])
def test_interrupted_merge_leaves_table_readable(spark, folder, part):
    table = KeyedTable(spark, folder, sums, snapshot_every=2)
    df = spark.range(1).withColumn("amount", lit(1))
    table.merge("first", df)
    with stopped_at(part, published=False):
        table.merge("second", df)
    assert table.read().first().amount == (1 if part == "changes" else 2)
    table.merge("second", df)
    assert table.read().first().amount == 2


def test_snapshot_is_ignored_until_its_changes_are_marked_compacted(spark, folder):
    def open_table():
        return KeyedTable(spark, folder, sums, snapshot_every=2)

    df = spark.range(1).withColumn("amount", lit(1))
    open_table().merge("first", df)
    with stopped_at("snapshots", published=True):
        open_table().merge("second", df)
    assert open_table().read().collect() == [(0, 2)]
    for load_id in ("second", "third", "first"):
        open_table().merge(load_id, df)
    assert open_table().read().collect() == [(0, 3)] and open_table().loads() == [
        "first",
        "second",
        "third",
    ]


def test_snapshot_of_empty_loads_preserves_schema(spark, folder):
    KeyedTable(spark, folder, sums, snapshot_every=1).merge(
        "empty", spark.range(0).withColumn("amount", lit(1))
    )
    stored_df = KeyedTable(spark, folder, sums).read()
    assert stored_df.columns == ["id", "amount"] and stored_df.isEmpty()


def test_listed_and_retained_file_counts_stay_bounded_across_merges(spark, folder):
    def list_paths_spy(*args):
        listing = list_paths(*args)
        path_counts[-1] += listing.count(folder)
        return listing

    KeyedTable(spark, folder, sums).merge(
        "earlier run", spark.range(0).withColumn("amount", lit(1))
    )
    previous_run_files = set(Path(folder).rglob("*.parquet"))
    table = KeyedTable(
        spark, folder, sums, snapshot_every=2, partition=bucket_for_key("id", 4)
    )
    path_counts = []
    files = []
    with patch("billherald.sources.tables.list_paths", list_paths_spy):
        for load_number in range(12):
            path_counts.append(0)
            table.merge(
                str(load_number),
                spark.range(20, numPartitions=1).withColumn("amount", lit(1)),
            )
            table.remove_superseded()
            files.append(set(Path(folder).rglob("*.parquet")))
    assert (
        path_counts[-2:] == path_counts[2:4]
        and len(files[-2]) == len(files[2])
        and previous_run_files < files[-1]
    )
    assert dict(table.read().collect()) == dict.fromkeys(range(20), 12)


def test_replace_overwrites_date_range_including_days_without_new_rows(spark, folder):
    def make_days_df(label, *days):
        return make_df(
            spark,
            "day date, label string",
            [dict(day=date(2026, 1, n), label=label) for n in days],
        )

    table = DayTable(spark, folder, "day")
    table.replace(make_days_df("old", 1, 2, 3, 3, 4))
    files_before = set(Path(folder).rglob("*.parquet"))
    table.replace(make_days_df("new", 2, 2, 9), date(2026, 1, 2), date(2026, 1, 3))
    stored_rows = sorted(
        (row.day.day, row.label)
        for row in DayTable(spark, folder, "day").read().collect()
    )
    assert stored_rows == [(1, "old"), (2, "new"), (2, "new"), (4, "old")]
    assert files_before < set(Path(folder).rglob("*.parquet"))


def test_materialize_writes_to_shared_scratch_folder(spark):
    scratch_root = scratch_folder(spark, "any").rpartition("/")[0].removeprefix("file:")
    assert all(
        scratch_root in file
        for file in materialize(spark.range(3), "numbers").inputFiles()
    )


def test_scratch_scope_deletes_own_folders_and_promotes_retained_ones_to_parent(spark):
    def exists_on_disk(rows):
        return Path(rows.inputFiles()[0].removeprefix("file:")).exists()

    existing_df = materialize(spark.range(1), "numbers")
    with scratch_scope(spark):
        with scratch_scope(spark) as retain:
            (inner_df,) = run_concurrently(
                spark, lambda: materialize(existing_df, "numbers")
            )
            retained_df = retain(inner_df, "numbers")
        assert exists_on_disk(retained_df) and not exists_on_disk(inner_df)
    assert exists_on_disk(existing_df) and not exists_on_disk(retained_df)


def test_scratch_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "any")
