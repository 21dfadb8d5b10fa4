"""Processing and compaction avoid redundant table scans. All items and responses are synthetic."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, nullif

from billherald.operators import narrowing
from billherald.operators.suppression import flag_suppressed
from billherald.session import materialize
from billherald.sources import tables
from billherald.sources.transports import ReplayTransport
from tests.builders import START, contact, work_item
from tests.support import make_df, count_rows_read, session_settings

LARGE_ROW_COUNT = 20_000


def make_materialized_df(spark, schema, rows):
    return materialize(make_df(spark, schema, rows).coalesce(1), "test")


def make_attempt(attempt_id, transaction_id, status, **overrides):
    return (
        dict(
            attempt_id=attempt_id,
            transaction_id=transaction_id,
            sent_ts=START,
            http_status=status,
        )
        | overrides
    )


def test_route_preserves_positions_of_duplicate_and_null_rows(spark):
    attempts = [make_attempt(2, "a", 503)] * 2 + [
        make_attempt(3, "a", 202),
        make_attempt(4, "a", None, sent_ts=None),
        make_attempt(5, None, 202),
    ]
    messages = make_df(
        spark,
        "transaction_id string",
        [dict(transaction_id=key) for key in ("a", "a", "b", None)],
    )
    routed_df = (
        ReplayTransport(make_df(spark, "delivery_attempts", attempts))
        .route(messages, 3)
        .orderBy("transaction_id")
    )
    expected = [
        (None, None, None),
        *[("a", [1, 2, 3], [None, 503, 503])] * 2,
        ("b", None, None),
    ]
    assert (
        routed_df.select("transaction_id", "route.place", "route.http_status").collect()
        == expected
    )


def test_suppression_scans_history_once_and_includes_contact_with_equal_timestamp(
    spark,
):
    history = make_materialized_df(
        spark,
        "contact_history",
        [contact(str(n), ban_hash=str(n)) for n in range(LARGE_ROW_COUNT)],
    )
    cases = [
        ("7", START - timedelta(microseconds=1)),
        ("7", START),
        ("7", START),
        ("7", None),
        (None, START),
    ]
    rows = [
        dict(n=n, campaign_id="PENDING_CREDITS", ban_hash=ban, enqueued_ts=ts)
        for n, (ban, ts) in enumerate(cases)
    ]
    items = make_df(
        spark, "n int, campaign_id string, ban_hash string, enqueued_ts timestamp", rows
    )
    flagged_df = flag_suppressed(items, history).select("n", "suppressed")
    assert (
        LARGE_ROW_COUNT
        <= count_rows_read(spark, flagged_df.collect)
        < 2 * LARGE_ROW_COUNT
    )
    assert sorted(flagged_df.collect()) == list(
        enumerate([False, True, True, False, False])
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
@pytest.mark.parametrize(("threshold", "scans"), [("1m", 1), ("-1", 2)])
def test_sparse_join_splits_input_only_when_join_would_shuffle(
    spark, monkeypatch, how, threshold, scans
):
    monkeypatch.setattr(narrowing, "SMALL_TABLE_BYTES", 0)
    large_df = make_materialized_df(
        spark, "id bigint", [dict(id=n) for n in (None, 7, *range(LARGE_ROW_COUNT))]
    )
    small_df = make_materialized_df(
        spark,
        "id bigint, note string",
        [dict(id=n, note="held") for n in (None, 7, 7, 9)],
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined_df = narrowing.join_sparse_matches(large_df, small_df, "id", how)
        assert count_rows_read(spark, joined_df.collect) // LARGE_ROW_COUNT == scans
    assert sorted(joined_df.collect(), key=str) == sorted(
        large_df.join(small_df, "id", how).collect(), key=str
    )


@pytest.mark.parametrize("file_bytes", [300, tables.FILE_BYTES])
def test_count_reflects_loads_and_compactions_from_any_writer(
    spark, folder, monkeypatch, file_bytes
):
    monkeypatch.setattr(tables, "FILE_BYTES", file_bytes)
    table, other_writer = (
        tables.TieredTable(spark, folder, "id", lambda df: df.distinct())
        for _ in range(2)
    )
    table.append(
        "twice",
        spark.range(400, numPartitions=1).select(
            nullif(col("id") % 200, lit(0)).alias("id")
        ),
    )
    assert table.count() == 400
    table.compact()
    assert table.count() == 200
    other_writer.merge("later", spark.range(199, 202))
    assert table.count() == 202
    other_writer.compact()
    assert table.count() == table.read().count() == 202
