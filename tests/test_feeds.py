"""Tests that a stream processes each feed load exactly once, without listing completed generations."""

from fnmatch import fnmatchcase
from functools import partial

import pytest

from billherald.session import run_concurrently, list_paths
from billherald.sources.tables import FeedTable, LoadTable, _glob_patterns_from_number
from billherald.streaming.job import StreamJob
from tests.fake_service import stopped_at


class CopyJob(StreamJob):
    def __init__(self, spark, folder):
        super().__init__(spark, folder)
        self.copies = LoadTable(spark, f"{folder}/copies", "id bigint")

    def apply(self, load_id, batch):
        self.copies.append(load_id, batch)

    def result(self):
        return self.copies.read()


@pytest.fixture(autouse=True)
def two_loads_per_generation(monkeypatch):
    monkeypatch.setattr("billherald.sources.tables.COMPACT_EVERY", 2)


def make_feed_table(spark, folder, name="feed"):
    return FeedTable(spark, f"{folder}/{name}", "id bigint")


def publish(table, *numbers):
    for number in numbers:
        table.append(
            f"run {number}: a+b/é",
            table.spark.range(number, number + 1, numPartitions=1),
        )


def follow(table, folder):
    """Consume the feed with a new job instance and return the number of loads its stream lists."""
    query = CopyJob(table.spark, f"{folder}/job").follow(table)
    query.awaitTermination()
    pattern = (
        query.lastProgress.sources[0].description.partition("[")[2].removesuffix("]")
    )
    return list_paths(table.spark, pattern).count("load_id=")


def ids(df):
    return sorted(row.id for row in df.collect())


@pytest.mark.parametrize("first", [0, 1, 9, 10, 19, 98, 99, 100, 909, 1234])
def test_glob_patterns_match_each_number_from_lower_bound_once(first):
    match_counts = [
        sum(
            fnmatchcase(str(n), pattern)
            for pattern in _glob_patterns_from_number(first)
        )
        for n in range(12_000)
    ]
    assert match_counts == [n >= first for n in range(12_000)]


def test_sealed_loads_stay_readable_and_deduplicated_after_concurrent_appends(
    spark, folder
):
    table = make_feed_table(spark, folder)
    assert table.read().isEmpty()
    run_concurrently(spark, *(partial(publish, table, number) for number in range(7)))
    table.remove_superseded()
    publish(reader := make_feed_table(spark, folder), 0, 6)
    assert reader.open_generation() == 3 and ids(reader.read()) == list(range(7))
    assert dict(reader.read_with_load_ids().collect()) == dict(
        enumerate(reader.loads())
    )
    assert not any("load_id=" in path for path in reader.superseded())
    with pytest.raises(TypeError, match="cannot be replaced"):
        reader.rewrite(lambda df: df)


def test_loads_listed_on_restart_stay_bounded_as_feed_grows(spark, folder):
    listed_counts = []
    for number in range(0, 24, 2):
        publish(make_feed_table(spark, folder), number, number + 1)
        listed_counts.append(follow(make_feed_table(spark, folder), folder))
    assert listed_counts == [2] + [4] * 11
    assert ids(CopyJob(spark, f"{folder}/job").result()) == list(range(24))
    assert follow(make_feed_table(spark, folder), f"{folder}/new reader") == 24


def test_loads_sealed_before_batch_replay_are_not_skipped(spark, folder, monkeypatch):
    def fail_after_replay(job, load_id, batch):
        if int(load_id.rpartition("-")[2]):
            raise RuntimeError("stopped on purpose")
        job.copies.append(load_id, batch)

    publish(table := make_feed_table(spark, folder), 0)
    with stopped_at("copies", published=False):
        follow(table, folder)
    publish(table, 1, 2, 3, 4)
    with monkeypatch.context() as patcher, pytest.raises(Exception, match="on purpose"):
        patcher.setattr(CopyJob, "apply", fail_after_replay)
        follow(table, folder)
    assert follow(table, folder) == 5 and ids(
        CopyJob(spark, f"{folder}/job").result()
    ) == list(range(5))


def test_progress_on_one_feed_does_not_skip_loads_of_another(spark, folder):
    for name, numbers in (("first", range(3)), ("second", range(3, 6))):
        publish(table := make_feed_table(spark, folder, name), *numbers)
        follow(table, folder)
    assert ids(CopyJob(spark, f"{folder}/job").result()) == list(range(6))
