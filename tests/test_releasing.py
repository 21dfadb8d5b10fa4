"""Release decisions match a sequential queue scan for any account size, with bounded input to the stateful task."""

import random
from datetime import timedelta

import pytest

from billherald.operators.releasing import pack_release_candidates
from billherald.queries.example import HASH_KEY
from billherald.sources.warehouse import Warehouse
from billherald.streaming.work import SuppressWork
from tests.builders import work_item
from tests.fake_service import stopped_at
from tests.support import add_file


def reference_blockers(items):
    blockers, last_released = {}, {}
    for item in items:
        previous = last_released.get(item["ban"])
        blocked = previous and previous["enqueued_ts"] >= item[
            "enqueued_ts"
        ] - timedelta(30)
        blockers[item["message_seq"]] = previous["message_seq"] if blocked else None
        last_released[item["ban"]] = previous if blocked else item
    return blockers


@pytest.fixture
def decide(spark, folder):
    def run(items=()):
        for part in range(3 * bool(items)):
            add_file(folder, "work_items", items[::-1][part::3])
        job = SuppressWork(spark, f"{folder}/job", HASH_KEY, max_contenders=3)
        decisions_df = job.drain(Warehouse(spark, folder).stream("work_items"))
        return (
            dict(decisions_df.select("message_seq", "blocked_by").collect()),
            job.busy_releases,
        )

    return run


def test_each_partition_emits_one_bounded_row_for_hot_account_with_distinct_timestamps(
    spark,
):
    account_expr = "IF(id % 3 = 0, 'busy', string(id % 1000)) AS account"
    candidates = spark.range(0, 240_000, 1, 4).selectExpr(
        f"struct({account_expr}, id AS message_seq, id AS queued, id) AS turn"
    )
    packed_rows = (
        pack_release_candidates(candidates, max_contenders=50)
        .filter("account = 'busy'")
        .collect()
    )
    assert [len(row.contenders) for row in packed_rows] == [51 * 24] * 4


def test_burst_within_one_window_is_resolved_from_streaming_state_only(decide):
    items = [
        work_item(seq, "busy", seq / 100 + 40 * (seq >= 500)) for seq in range(1_000)
    ]
    decide(items[:500])
    decisions, busy_releases = decide(items[500:])
    assert decisions == reference_blockers(items) and not busy_releases.has_loads()


def test_accounts_overflowing_state_match_reference_across_restarts_and_compactions(
    decide, monkeypatch
):
    monkeypatch.setattr("billherald.sources.tables.COMPACT_EVERY", 2)
    rng, items = random.Random(7), []
    for seq in range(2_000):
        # One account is always a hot key, one is idle in the second batch and one is hot only from the third batch on.
        bans = [
            "always",
            *["pausing"] * (seq // 500 != 1),
            *["late"] * (seq >= 1_000 or seq % 200 == 0),
            str(seq % 90),
        ]
        items.append(
            work_item(seq, rng.choice(bans), seq / 10 - rng.choice([0, 0, 0, 45]))
        )
    decide(items[:500])
    with stopped_at("busy_releases", published=True):
        decide(items[500:1_000])
    decide()
    with stopped_at("decisions", published=True):
        decide(items[1_000:1_500])
    decisions, busy_releases = decide(items[1_500:])
    assert decisions == reference_blockers(items)
    assert 3 <= busy_releases.read().count() < 30
