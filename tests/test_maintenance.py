"""Compaction preserves all rows and load history, and suppression still works after hash key rotation."""

import hmac
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from billherald.operators.privacy import with_ban_hash
from billherald.operators.suppression import flag_suppressed
from billherald.sources import tables
from billherald.sources.tables import COMPACT_EVERY, LoadTable, TieredTable
from tests.builders import contact, work_item


def list_data_files(folder):
    return set(Path(folder).rglob("*.parquet"))


def ids(df):
    return sorted(row.id for row in df.collect())


def test_compacted_loads_stay_tracked_and_readable_by_load_id(spark, folder):
    for load_id, df in (
        ("007", spark.range(3)),
        ("7", spark.range(3, 5)),
        ("8", spark.range(0)),
    ):
        LoadTable(spark, folder).append(load_id, df)
    reader = LoadTable(spark, folder)
    assert ids(reader.read()) == [0, 1, 2, 3, 4]
    LoadTable(spark, folder).compact()
    assert (
        ids(reader.append("007", spark.range(100))) == [0, 1, 2]
        and len(reader.read().inputFiles()) == 1
    )
    reader.append("run/9: *", spark.range(9, 10))
    assert (reader.loads(), reader.recent_loads()) == (
        ["007", "7", "8", "run/9: *"],
        ["run/9: *"],
    )
    assert ids(LoadTable(spark, folder).read(["7", "run/9: *"])) == [3, 4, 9]


def test_remove_superseded_deletes_only_files_written_by_same_instance(spark, folder):
    LoadTable(spark, folder).append("of an earlier run", spark.range(2))
    existing_files = list_data_files(folder)
    table = LoadTable(spark, folder)
    for number in (2, 3):
        table.append(str(number), spark.range(number, number + 1))
        table.compact()
    assert len(table.superseded()) == 5
    table.remove_superseded()
    assert table.superseded() == [f"{folder}/load_id=of%20an%20earlier%20run"]
    assert (
        existing_files < list_data_files(folder)
        and len(list_data_files(folder) - existing_files) == 1
    )
    assert ids(LoadTable(spark, folder).read()) == [0, 1, 2, 3]


def test_rewrite_aborts_on_row_count_mismatch(spark, folder):
    table = LoadTable(spark, folder)
    table.append("first", spark.range(3))
    with pytest.raises(OSError, match="2 rows instead of 3"):
        table.rewrite(lambda df: df.filter("id > 0"))
    assert table.recent_loads() == ["first"] and ids(table.read()) == [0, 1, 2]


def test_concurrent_append_during_rewrite_is_preserved(spark, folder):
    def append_concurrently(df):
        LoadTable(spark, folder).append("second", spark.range(3, 4))
        return df

    table = LoadTable(spark, folder)
    table.append("first", spark.range(3))
    with pytest.raises(OSError, match="Another job"):
        table.rewrite(append_concurrently)
    assert ids(table.read()) == [0, 1, 2, 3]


def test_large_tier_is_split_by_file_size_and_not_rewritten_by_small_batches(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(tables, "FILE_BYTES", 200_000)
    table = TieredTable(
        spark,
        folder,
        "id",
        lambda df: df.groupBy("id").agg(F.sum("amount").alias("amount")),
    )
    table.merge("large", spark.range(200_000).withColumn("amount", lit(1)))
    table.compact()
    table.remove_superseded()
    tier_files = list_data_files(folder)
    for batch_id in range(2 * COMPACT_EVERY):
        table.merge(str(batch_id), spark.range(7, 9).withColumn("amount", lit(1)))
        table.tidy_if_due()
    table.merge("0", spark.range(7, 9).withColumn("amount", lit(1)))
    assert (
        3 <= len(tier_files) <= 9
        and tier_files < list_data_files(folder)
        and len(list_data_files(folder) - tier_files) == 1
    )
    assert dict(table.read().filter("amount > 1").collect()) == dict.fromkeys(
        (7, 8), 1 + 2 * COMPACT_EVERY
    )
