"""Streaming jobs produce the expected results regardless of batch boundaries, interruptions and replays."""

import random
from collections import namedtuple
from datetime import timedelta
from functools import partialmethod
from pathlib import Path

import pytest

from billherald.operators.work import dedupe_work, with_key_run
from billherald.queries.example import HASH_KEY
from billherald.queries.statements import statement
from billherald.sources.tables import COMPACT_EVERY, KeyedTable
from billherald.sources.warehouse import Warehouse
from billherald.streaming.answers import OverdueWork, union_work_and_responses
from billherald.streaming.feeds import CompletedPromotions, FirstCredits
from billherald.streaming.work import SuppressWork, dedupe_within
from tests.builders import build_single_account_tables, work_item
from tests.fake_service import stopped_at
from tests.support import (
    add_file,
    assert_matches_reference_sql,
    connect_duckdb,
    make_df,
    write_tables,
)


def make_job_factory(job_class, *args):
    return lambda tables, folder: job_class(tables.spark, folder, *args)


Case = namedtuple("Case", "feed make_job stop_after")


def split_into_thirds(rows):
    size = len(rows) // 3
    return rows[:size], rows[size : 2 * size], rows[2 * size :]


def assert_stream_matches_sql(result, name, data_dir):
    assert_matches_reference_sql(
        result.select(*connect_duckdb(data_dir).sql(statement(name)).columns),
        name,
        data_dir,
    )


def list_batch_loads(folder, batch_id):
    return list(Path(folder, "job").rglob(f"load_id=*batch-{batch_id:010d}"))


@pytest.fixture
def frequent_merges(monkeypatch):
    monkeypatch.setattr("billherald.sources.tables.COMPACT_EVERY", 2)
    monkeypatch.setattr(
        KeyedTable, "__init__", partialmethod(KeyedTable.__init__, snapshot_every=2)
    )


def test_overdue_work_handles_either_source_arriving_first(
    spark, odd_rows, odd_dir, folder
):
    def run_job():
        streams = map(
            Warehouse(spark, folder).stream, ("work_items", "delivery_attempts")
        )
        return OverdueWork(spark, f"{folder}/job").drain(
            union_work_and_responses(*streams)
        )

    item_batches = split_into_thirds(odd_rows["work_items"])
    response_batches = split_into_thirds(
        sorted(odd_rows["delivery_attempts"], key=lambda attempt: attempt["sent_ts"])
    )
    add_file(folder, "work_items", item_batches[0])
    add_file(folder, "delivery_attempts", response_batches[2])
    run_job()
    add_file(folder, "work_items", item_batches[1] + item_batches[2])
    with stopped_at("events", published=True):
        run_job()
    for late_responses in response_batches[:2]:
        add_file(folder, "delivery_attempts", late_responses)
        result_df = run_job()
    assert_stream_matches_sql(result_df, "overdue_work_stream", odd_dir)


@pytest.mark.parametrize("run_count", [4, 300])
def test_dedupe_work_drops_seen_keys_with_few_or_many_runs(spark, run_count):
    items_df = make_df(
        spark, "work_items", [work_item(seq) for seq in range(run_count)]
    )
    deduped_df = dedupe_work(
        items_df, seen=with_key_run(items_df.filter("message_seq != 2"))
    )
    assert [row.message_seq for row in deduped_df.collect()] == [2]


def test_deduplication_with_bounded_state(spark, folder):
    for rows in (
        [work_item(1), work_item(2)],
        [work_item(3, run="run-1", day=1), work_item(4, day=1)],
    ):
        add_file(folder, "work_items", rows)
        deduped_df = dedupe_within(
            Warehouse(spark, folder).stream("work_items"), "2 days"
        )
        writer = deduped_df.writeStream.option(
            "checkpointLocation", f"{folder}/checkpoint"
        ).trigger(availableNow=True)
        writer.start(f"{folder}/passed").awaitTermination()
    assert sorted(
        row.message_seq for row in spark.read.parquet(f"{folder}/passed").collect()
    ) == [1, 2, 4]


def test_small_batch_accesses_only_its_own_accounts_in_state_store(spark, folder):
    def run_batch(items):
        add_file(folder, "work_items", items)
        query = job.start(Warehouse(spark, folder).stream("work_items"))
        query.awaitTermination()
        return query.lastProgress.stateOperators[0]

    job = SuppressWork(spark, f"{folder}/job", HASH_KEY)
    run_batch([work_item(seq, str(seq), day=100) for seq in range(10_000)])
    # Of these 1,000 accounts, odd ones are past the suppression window; items for even ones arrive 100 days late.
    metrics = run_batch(
        [work_item(10_000 + n, str(n), day=131 * (n % 2)) for n in range(1_000)]
    )
    assert (metrics.numRowsTotal, metrics.numRowsUpdated) == (10_000, 500)
    assert (
        metrics.customMetrics["rocksdbGetCount"] <= 2_000
        and metrics.customMetrics["rocksdbPutCount"] == 500
    )
    decisions = dict(
        job.result()
        .filter("message_seq >= 10000")
        .select("message_seq", "blocked_by")
        .collect()
    )
    assert decisions == {10_000 + n: None if n % 2 else n for n in range(1_000)}
    assert "RocksDB" not in spark.conf.get(
        "spark.sql.streaming.stateStore.providerClass"
    )


def test_suppression_of_hot_key_across_files_matches_sequential_processing(
    spark, folder
):
    rng = random.Random(4)
    items = []
    expected = {}
    last_allowed = {}
    for seq in range(30_000):
        ban = rng.choice(["busy", "busy", str(seq % 50)])
        day = seq / 100 - rng.choice([0, 0, 45])
        items.append(work_item(seq, ban, day))
        blocked = ban in last_allowed and last_allowed[ban]["enqueued_ts"] >= items[-1][
            "enqueued_ts"
        ] - timedelta(30)
        expected[seq] = last_allowed[ban]["message_seq"] if blocked else None
        last_allowed[ban] = last_allowed[ban] if blocked else items[-1]
    for batch in split_into_thirds(items):
        for part in range(3):
            add_file(folder, "work_items", batch[::-1][part::3])
        result_df = SuppressWork(spark, f"{folder}/job", HASH_KEY).drain(
            Warehouse(spark, folder).stream("work_items")
        )
    assert dict(result_df.select("message_seq", "blocked_by").collect()) == expected


def test_sink_table_compacts_loads_while_streaming(spark, odd_rows, odd_dir, folder):
    for part in range(COMPACT_EVERY + 2):
        add_file(
            folder,
            "promo_transactions",
            odd_rows["promo_transactions"][part :: COMPACT_EVERY + 2],
        )
    stream = Warehouse(spark, folder).stream(
        "promo_transactions", max_files_per_batch=1
    )
    completions_df = CompletedPromotions(
        Warehouse(spark, odd_dir), f"{folder}/job"
    ).drain(stream)
    assert_stream_matches_sql(completions_df, "completed_promotions_stream", odd_dir)
    assert len(list(Path(folder, "job").rglob("*.parquet"))) == 3


def test_overdue_work_reads_compacted_events(
    spark, odd_rows, odd_dir, folder, frequent_merges
):
    feeds = ("work_items", "delivery_attempts")
    for feed, step in zip(feeds, (1, -1)):
        for rows in split_into_thirds(odd_rows[feed])[::step]:
            add_file(folder, feed, rows)
    streams = (
        Warehouse(spark, folder).stream(feed, max_files_per_batch=1) for feed in feeds
    )
    overdue_df = OverdueWork(spark, f"{folder}/job").drain(
        union_work_and_responses(*streams)
    )
    assert_stream_matches_sql(overdue_df, "overdue_work_stream", odd_dir)
    assert list_batch_loads(folder, 2) and not list_batch_loads(folder, 0)


def test_first_credits_match_sql_with_follow_expirations_enabled(
    spark, odd_dir, folder
):
    tables = Warehouse(spark, odd_dir)
    credits_df = FirstCredits(tables, folder, follow_expirations=True).drain(
        tables.stream("pending_activity")
    )
    assert_stream_matches_sql(credits_df, "first_credits_stream", odd_dir)


def test_running_first_credits_stream_picks_up_new_expirations(spark, folder):
    rows = build_single_account_tables(lines=3)
    tables = Warehouse(spark, folder)
    initial_credit, *later_credits = rows["pending_activity"]
    write_tables(folder, rows | {"pending_activity": [initial_credit]})
    job = FirstCredits(tables, f"{folder}/job", follow_expirations=True)
    query = job.start(tables.stream("pending_activity"), "1 second")
    try:
        query.processAllAvailable()
        add_file(
            folder,
            "promo_transactions",
            [dict(line_id=n, promo_id=" t1", status_cd="e") for n in (0, 1)],
        )
        # Stage and rename the file so the running stream never reads a partial write.
        add_file(f"{folder}/draft", "pending_activity", later_credits)
        next(Path(folder, "draft").glob("*/*")).rename(
            Path(folder, "pending_activity.parquet", "later.parquet")
        )
        while (
            len(
                [progress for progress in query.recentProgress if progress.numInputRows]
            )
            < 2
        ):
            query.processAllAvailable()
    finally:
        query.stop()
    assert job.result().select("ban", "credit_count").collect() == [("1001", 2)]
