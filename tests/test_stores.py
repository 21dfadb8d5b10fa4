"""Tests for input tables, the ledger, audience and promotion state, backfills and the relational history."""

from datetime import date, timedelta

import pytest
from pyspark.errors import AnalysisException

from billherald.operators.privacy import with_ban_hash
from billherald.operators.suppression import flag_suppressed, window_days
from billherald.operators.validation import validate_required
from billherald.plans.audiences import backfill_credit_audiences
from billherald.plans.staging import PromotionState
from billherald.queries.audiences import (
    pending_credit_audience,
    promotion_expiry_audience,
)
from billherald.queries.example import RUN
from billherald.sources.relational import RelationalHistory, resolve_jdbc_url
from billherald.sources.warehouse import CatalogWarehouse, Warehouse, query_warehouse
from tests.builders import START, contact, build_single_account_tables, work_item
from tests.fake_service import stopped_at
from tests.support import (
    add_file,
    assert_matches_reference_sql,
    assert_same_rows,
    make_df,
    collect_records,
    session_settings,
    write_tables,
)


def test_promotion_state_merges_only_incomplete_or_updated_months(
    spark, odd_dir, folder
):
    def get_loaded_months(state):
        return [load_id.partition(":")[0] for load_id in state.versions.loads()]

    transactions = Warehouse(spark, odd_dir).table("promo_transactions")
    with stopped_at("rejects", published=False):
        PromotionState(spark, f"{folder}/stopped").merge_by_month(transactions)
    resumed = PromotionState(spark, f"{folder}/stopped")
    full_load = PromotionState(spark, f"{folder}/at-once")
    assert get_loaded_months(resumed) == ["2026-07"]
    resumed.merge_by_month(transactions.filter("load_ts < '2026-09-04'"))
    resumed.merge_by_month(transactions)
    full_load.merge("all", transactions)
    assert get_loaded_months(resumed) == [
        "2026-07",
        "2026-08",
        "2026-09",
        "2026-09",
        "undated",
    ]
    assert_same_rows(
        collect_records(resumed.read().select(*full_load.read().columns)),
        collect_records(full_load.read()),
    )
    assert_same_rows(
        collect_records(resumed.rejects.read()),
        collect_records(full_load.rejects.read()),
    )


def test_single_day_backfill_overwrites_only_that_day(spark, folder):
    def build_warehouse(name, line_count):
        rows = build_single_account_tables(line_count)
        rows["pending_activity"] += [
            {**row, "added_date": date(2026, 9, 1)} for row in rows["pending_activity"]
        ]
        return Warehouse(spark, write_tables(f"{folder}/{name}", rows))

    backfill_credit_audiences(build_warehouse("before", 1), f"{folder}/out")
    table = backfill_credit_audiences(
        build_warehouse("after", 2),
        f"{folder}/out",
        RUN.activity_date,
        RUN.activity_date,
    )
    assert sorted(
        (row.added_date.day, len(row.credit_details)) for row in table.read().collect()
    ) == [(1, 1), (2, 2)]


def test_query_parameters_prevent_sql_injection(spark, odd_dir):
    query = "SELECT * FROM {promotions} WHERE catalog_promo_id = :id"
    assert query_warehouse(Warehouse(spark, odd_dir), query, {"id": "T1"}).count() == 1
    assert (
        query_warehouse(Warehouse(spark, odd_dir), query, {"id": "' OR '' = '"}).count()
        == 0
    )


def test_catalog_tables_are_conformed_to_declared_schema(spark, odd_dir):
    source_df = spark.sql(
        "SELECT 1 AS MARKET_ID, '2' AS BILL_CYCLE_ID, 3L AS BILL_CLOSE_DAY, 4 AS MORE"
    )
    source_df.createOrReplaceGlobalTempView("bill_cycles")
    cycles = CatalogWarehouse(spark, "global_temp").table("bill_cycles")
    assert (
        cycles.collect() == [(2, 1, 3)]
        and cycles.dtypes == Warehouse(spark, odd_dir).table("bill_cycles").dtypes
    )


def test_relational_history_requires_connection_and_deduplicates_rewritten_rows(spark):
    with pytest.raises(ValueError):
        RelationalHistory(spark, None)
    history = RelationalHistory(spark, resolve_jdbc_url(spark))
    contact_ts = START - timedelta(microseconds=1)
    for _ in range(2):
        rows = [
            contact("1", at=contact_ts, campaign_id="LONG" * 100),
            contact("2", status="CONTACTED "),
        ]
        history.append(make_df(spark, "contact_history", rows))
    assert [
        (row["history_id"], row["contact_ts"])
        for row in collect_records(history.recent_contacts(START))
    ] == [("1", contact_ts)]


def test_required_columns_may_be_zero_or_false_but_not_blank_null_or_absent(spark):
    df = make_df(
        spark,
        "zero int, no boolean, blank string, null_text string",
        [dict(zero=0, no=False, blank="\xa0\t")],
    )
    result = validate_required(
        df, ["null_text", "zero", "no", "blank", "absent"]
    ).first()
    assert result.errors == [
        f"Missing required field: {name}" for name in ("null_text", "blank", "absent")
    ]
    assert not result.is_valid and validate_required(df, []).first().is_valid


def test_audiences_are_independent_of_row_order_and_partitioning(
    spark, odd_rows, odd_dir, folder
):
    for name, rows in odd_rows.items():
        for part in range(3):
            add_file(folder, name, rows[::-1][part::3])
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        for query in (pending_credit_audience, promotion_expiry_audience):
            assert_matches_reference_sql(query(spark, folder), query.__name__, odd_dir)


def test_streaming_missing_table_raises(spark, folder):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        Warehouse(spark, folder).stream("work_items")
