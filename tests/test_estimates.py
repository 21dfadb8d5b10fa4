"""Tests that sketch-based estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, make_dt_interval

from billherald.operators import screening
from billherald.queries import estimates
from billherald.queries.statements import statement
from billherald.reports.contacts import rolling_reach
from billherald.reports.sources import find_heavy_hitters
from tests.builders import START
from tests.odd_tables import ban_hash
from tests.support import connect_duckdb, make_df, session_settings


@pytest.fixture(params=["odd", "sf0.1"])
def data_dir(request, odd_dir, data_root):
    return odd_dir if request.param == "odd" else f"{data_root}/{request.param}"


def assert_quantiles(sorted_values, quantiles):
    count = len(sorted_values)
    for probability, value in quantiles.items():
        ranks = range(
            bisect_left(sorted_values, value) + 1,
            bisect_right(sorted_values, value) + 1,
        )
        assert any(
            abs(rank - probability * count) <= 0.005 * count + 1 for rank in ranks
        )
    assert list(quantiles.values()) == sorted(quantiles.values())


def test_rolling_reach(spark, data_dir):
    query = """SELECT campaign_id, contact_ts::DATE, list(ban_hash)
        FROM contact_history WHERE status = 'CONTACTED' GROUP BY ALL"""
    exact = {
        (campaign, day): hashes
        for campaign, day, hashes in connect_duckdb(data_dir).sql(query).fetchall()
    }
    rows = estimates.approx_rolling_reach(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, len(hashes)) for key, hashes in exact.items()
    )
    for campaign, day, _, *reach_estimates in rows:
        for estimate, window_days in zip(reach_estimates, (1, 30), strict=True):
            expected = len(
                {
                    h
                    for lag in range(window_days)
                    for h in exact.get((campaign, day - timedelta(lag)), ())
                }
            )
            assert abs(estimate - expected) <= max(0.05 * expected, 2)


def test_reach_above_sketch_capacity_ignores_duplicates_and_order(spark):
    history = spark.range(150_000).select(
        lit("C").alias("campaign_id"),
        lit("CONTACTED").alias("status"),
        col("id").cast("string").alias("ban_hash"),
        (lit(START) + make_dt_interval((col("id") / 50_000).cast("int"))).alias(
            "contact_ts"
        ),
    )
    duplicated = history.union(history).repartition(3)
    baseline, actual = (
        sorted(rolling_reach(df).drop("contact_count").collect())
        for df in (history, duplicated)
    )
    assert baseline == actual
    assert [row.accounts_30_days for row in baseline] == pytest.approx(
        [50_000, 100_000, 150_000], rel=0.03
    )


def test_latency_percentiles(spark, data_dir):
    groups = connect_duckdb(data_dir).sql(
        """SELECT sent_ts::DATE, split_part(transaction_id, '-', -1), list(latency_ms ORDER BY latency_ms)
        FROM delivery_attempts WHERE latency_ms IS NOT NULL GROUP BY ALL"""
    )
    exact = {(day, moc): latencies for day, moc, latencies in groups.fetchall()}
    for row in estimates.approx_delivery_latency(spark, data_dir).collect():
        latencies = exact.pop((row.sent_date, row.moc))
        assert (row.attempt_count, row.timeout_count) == (
            len(latencies),
            sum(ms >= 30_000 for ms in latencies),
        )
        assert_quantiles(
            latencies, {0.5: row.p50_ms, 0.95: row.p95_ms, 0.99: row.p99_ms}
        )
    assert not exact


def test_bill_increase_quantiles(spark, data_dir):
    not_null_filter = "acct_id IS NOT NULL AND status_date IS NOT NULL"
    completed_trade_ins = (
        connect_duckdb(data_dir)
        .sql(statement("finished_trade_ins"))
        .filter(not_null_filter)
    )
    account_increases = completed_trade_ins.aggregate(
        "date_trunc('month', status_date)::DATE AS m, acct_id, -coalesce(sum(credit_amount), 0) AS rise"
    )
    exact = dict(account_increases.aggregate("m, list(rise ORDER BY rise)").fetchall())
    for row in estimates.approx_bill_increase_quantiles(spark, data_dir).collect():
        increases = exact.pop(row.end_month)
        assert (row.account_count, row.max_increase) == (len(increases), increases[-1])
        assert_quantiles(increases, {0.5: row.p50, 0.9: row.p90, 0.99: row.p99})
    assert not exact


def test_dominant_accounts_and_promotions(spark, data_dir):
    key_counts = (
        connect_duckdb(data_dir)
        .sql(
            """SELECT 'account', acct_id::VARCHAR, count(*) FROM promo_transactions GROUP BY ALL
        UNION ALL SELECT 'promotion', upper(trim(promo_id, ' ')), count(*) FROM promo_transactions GROUP BY ALL"""
        )
        .fetchall()
    )
    total = sum(count for key_type, _, count in key_counts if key_type == "account")
    exact = {
        (key_type, key): count
        for key_type, key, count in key_counts
        if key not in (None, "", "NULL")
    }
    rows = estimates.approx_dominant_accounts_and_promotions(spark, data_dir).collect()
    assert {row[:2] for row in rows} >= {
        key for key, count in exact.items() if count >= 0.01 * total
    }
    for row in rows:
        assert row.total_rows == total and exact[row[:2]] >= 0.005 * total
        assert abs(row.estimated_rows - exact[row[:2]]) <= 0.001 * total + 1


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    account = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 100 = 1 THEN -2 WHEN id % 200 = 2 THEN -3 ELSE id END AS acct_id"
    transactions = spark.range(450_000).selectExpr(
        account, "IF(id < 4500, 'early', string(id)) AS promo_id"
    )
    actual = {
        row.key_text: row.estimated_rows
        for row in find_heavy_hitters(transactions).collect()
    }
    actual.pop("-2", None)
    assert actual == pytest.approx({"-1": 150_000, "EARLY": 4500}, abs=451)


@pytest.mark.parametrize("count", [0, 3])
def test_heavy_hitters_with_empty_partitions(spark, count):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        actual = find_heavy_hitters(
            make_df(spark, "promo_transactions", [dict(acct_id=7)] * count)
        ).collect()
    assert actual == [("account", "7", 3, 3)][:count]


def test_suppression_screen_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    connection = connect_duckdb(data_dir)
    recent = set(
        connection.sql(statement("latest_contact"))
        .select("campaign_id, ban_hash")
        .fetchall()
    )
    queued = connection.sql(
        "SELECT message_seq, campaign_id, ban FROM work_items"
    ).fetchall()
    keys_by_seq = {seq: (campaign, ban_hash(ban)) for seq, campaign, ban in queued}
    rows = estimates.approx_suppression_screen(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (seq, *key) for seq, key in keys_by_seq.items()
    )
    positives, negatives = (
        {row[1:3] for row in rows if row.maybe_suppressed is flag}
        for flag in (True, False)
    )
    assert not negatives & (recent | positives)
    assert len(positives - recent) <= 0.02 * len(set(keys_by_seq.values()) - recent) + 5


def test_empty_bloom_filter_flags_nothing(spark):
    bloom_filter = screening.build_contact_bloom_filter(
        make_df(spark, "contact_history", [])
    )
    items = make_df(
        spark,
        "campaign_id string, ban_hash string",
        [dict(campaign_id="C", ban_hash="a")],
    )
    assert (
        screening.flag_maybe_suppressed(items, bloom_filter).first().maybe_suppressed
        is False
    )
