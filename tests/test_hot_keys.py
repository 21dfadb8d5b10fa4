"""Tests that skew-aware operators split hot keys and match their naive equivalents."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit

from billherald.operators import suppression
from billherald.operators.linking import connected_components, find_linked_accounts
from billherald.operators.skew import lookup, with_running_aggregates, top_k
from billherald.plans.campaigns import STANDARD_CAMPAIGNS
from billherald.queries.example import RUN
from billherald.session import materialize
from billherald.sources.warehouse import Warehouse
from tests.builders import START
from tests.support import (
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_records,
    session_settings,
)

# Lower the thresholds so that a few hundred thousand rows trigger AQE skew join handling.
SMALL_THRESHOLDS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def test_lookup_splits_hot_key_when_plain_join_does_not(spark):
    skewed_df = spark.range(300_000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "sha2(string(id), 256) AS text"
    )
    lookup_df = spark.range(300_000).groupBy(expr("id DIV 2").alias("key")).count()

    def collect_with_plan(joined):
        grouped = joined.groupBy("key").agg(
            F.max("text").alias("text"), F.sum("count").alias("count")
        )
        result = grouped.agg(F.max("text"), F.sum("count"))
        return result.collect(), get_physical_plan(result)

    with session_settings(spark, SMALL_THRESHOLDS):
        join_result, join_plan = collect_with_plan(
            skewed_df.join(lookup_df, "key", "left")
        )
        lookup_result, lookup_plan = collect_with_plan(
            lookup(skewed_df, lookup_df, ["key"])
        )
    assert lookup_result == join_result
    assert "skew=true" in lookup_plan and "skew=true" not in join_plan


def test_lookup_matches_null_keys_only_when_enabled(spark):
    df = make_df(spark, "key string", [dict(key="a"), dict(key=None)])
    assert lookup(df, df, ["key"], "inner").count() == 1
    assert lookup(df, df, ["key"], "inner", nulls_match=True).count() == 2


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        lookup(spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"])


def test_top_k_applies_partial_limit_before_shuffle(spark):
    df = spark.range(90_000).withColumn("key", expr("id DIV 30000"))
    assert "Partial" in get_physical_plan(
        top_k(df, ["key"], ["id"], suppression.ITEMS_PER_PASS, "n", ties=True)
    )


def test_top_k_above_window_group_limit_threshold(spark):
    ranked = top_k(
        spark.range(900_000).withColumn("key", lit("busy")),
        ["key"],
        [desc("id")],
        1500,
        "n",
    )
    assert ranked.count() == ranked.filter("id + n = 900000").count() == 1500


@pytest.mark.parametrize("inclusive", [True, False])
def test_running_aggregates_match_window_functions(spark, inclusive):
    rng = random.Random(1)
    rows = [
        dict(
            key=key,
            at=START + timedelta(seconds=second),
            total=rng.choice([None, 1, 5]),
            peak=rng.randrange(999),
        )
        for key in ("busy", "quiet", None)
        for second in rng.sample(range(900), 300 if key == "busy" else 4)
    ]
    df = make_df(spark, "key string, at timestamp, total bigint, peak int", rows)
    window = (
        Window.partitionBy("key")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    expected = df.withColumns(
        {"total": F.sum("total").over(window), "peak": F.max("peak").over(window)}
    )
    assert_same_rows(
        collect_records(
            with_running_aggregates(
                df, ["key"], ["at"], {"total": F.sum, "peak": F.max}, inclusive
            )
        ),
        collect_records(expected),
    )


@pytest.mark.parametrize("turn_length", [2, 1000])
def test_multi_pass_suppression_matches_sequential_processing(spark, turn_length):
    rng = random.Random(2)
    rows = []
    expected = {}
    latest = {}
    for seq in range(300):
        account = rng.choice(["busy", "busy", f"quiet-{seq % 20}"])
        day = seq // 3 - rng.choice([0, 0, 0, 45])
        rows.append(
            dict(
                message_seq=seq,
                campaign_id="C",
                ban_hash=account,
                enqueued_ts=START + timedelta(day),
            )
        )
        expected[seq] = (
            latest[account][0]
            if account in latest and latest[account][1] >= day - 30
            else None
        )
        if expected[seq] is None:
            latest[account] = (seq, day)
    schema = (
        "message_seq bigint, campaign_id string, ban_hash string, enqueued_ts timestamp"
    )
    items = suppression.with_turn(make_df(spark, schema, rows), 30)
    passes = []

    def process_pass(_, batch):
        passes.append(materialize(suppression.release_in_order(batch), "releases"))
        return passes[-1]

    releases = suppression.process_in_queue_order(
        items, process_pass, turn_length
    ).filter("released")
    assert (
        dict(
            suppression.with_blocker(items, releases)
            .select("message_seq", "blocked_by")
            .collect()
        )
        == expected
    )
    # 100 days span four suppression windows, so a few passes suffice regardless of the item count per account.
    assert len(passes) <= 6


@pytest.mark.parametrize(
    "campaign", STANDARD_CAMPAIGNS, ids=lambda campaign: campaign.campaign_id
)
def test_abridged_candidates_match_full_candidates_with_truncated_details(
    spark, odd_dir, campaign
):
    audience = (
        campaign.candidates(Warehouse(spark, odd_dir), RUN)
        .without_contacts()
        .materialized()
    )
    details_column = campaign.layout.details_field
    full_df = audience.nested()
    expected = full_df.withColumn(details_column, F.slice(details_column, 1, 3))
    assert_same_rows(
        collect_records(audience.abridged().select(*full_df.columns)),
        collect_records(expected),
    )


def test_connected_components_with_long_chain_and_random_edges(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1000, 1400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((rng.randrange(300), rng.randrange(300)) for _ in range(200)),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    rows = [dict(high=max(edge), low=min(edge)) for edge in edges if edge[0] != edge[1]]
    actual = connected_components(make_df(spark, "high int, low int", rows)).collect()
    assert sorted(actual) == sorted(
        (node, min(nodes)) for node, nodes in components.items() if node != min(nodes)
    )


def test_email_shared_by_more_than_fifty_accounts_does_not_link_them(spark):
    profiles = [
        dict(
            ban=f"{size}-{number:02d}",
            account_type="WIRELESS",
            email=f"shared{size}@example.com",
        )
        for size in (50, 51)
        for number in range(size)
    ]
    groups = find_linked_accounts(make_df(spark, "contact_profiles", profiles * 2))
    assert dict(groups.groupBy("group_size").count().collect()) == {50: 50, 1: 51}
