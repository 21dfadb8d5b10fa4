"""Test pipeline steps and reports on a small synthetic dataset against hand-computed results.

Account 1001 is a small business with lines 0 to 2 and two profiles. Line 3 belongs to a large company. Every line
has a first credit of 10. Lines 0 and 1 also complete a promotion, which is later soft-deleted on line 1. The promotion
on line 2 has a prior expiration.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from billherald.queries import messages
from billherald.queries.catalog import QUERIES
from tests.builders import START, contact, build_single_account_tables, work_item
from tests.support import write_tables


def build_example_tables():
    tables = build_single_account_tables(lines=4, profiles=2)
    tables["subscriptions"][3].update(acct_id=2, curr_fan_id="8")
    tables["accounts"].append(
        {**tables["accounts"][0], "acct_id": 2, "ban": "2002", "statements": []}
    )
    tables["organizations"][0]["platform_handler"] = "shop-portal"
    tables["organizations"].append(
        {**tables["organizations"][0], "fan_id": "8", "entity_type_cd": "BIG"}
    )
    tables["contact_profiles"].append(
        dict(ban="2002", account_type="WIRELINE", email="bo@example.com")
    )

    base_credit = tables["pending_activity"][0]
    overrides = (
        dict(bill_sys_geo_id=1),
        dict(credit_count=2),
        dict(promo_id="OTHER"),
        dict(promo_id=" null "),
    )
    tables["pending_activity"] += [
        {**base_credit, **override} for override in overrides
    ]
    for seq, row in enumerate(tables["pending_activity"]):
        row.update(activity_seq=seq, load_ts=datetime(2026, 9, 2 if seq < 6 else 5))

    _, txn_1, txn_2, txn_3 = transactions = tables["promo_transactions"]
    txn_1["update_ts"] = datetime(2026, 9, 3)
    txn_2.update(status_cd=" e", load_ts=datetime(2026, 8, 1))
    txn_3["applied_count"] = 23
    transactions.append(
        {
            **txn_1,
            "deleted_ind": "y",
            **dict.fromkeys(("update_ts", "load_ts"), datetime(2026, 9, 5)),
        }
    )

    tables["contact_history"] = [
        contact("h1", transaction_id="a:C:1001-email"),
        contact("h2", at=START + timedelta(hours=50), transaction_id="b:C:1001-email"),
        contact("h3", at=START + timedelta(90), transaction_id="c:C:1001-email"),
    ]
    responses = [
        ("a:C:1001-email", 202),
        ("a:C:1001-sms", 503),
        ("a:C:1001-sms", 404),
        *[("c:C:1001-email", 200)] * 2,
    ]
    tables["delivery_attempts"] = [
        dict(
            attempt_id=attempt_id,
            transaction_id=transaction_id,
            sent_ts=START,
            http_status=status,
        )
        for attempt_id, (transaction_id, status) in enumerate(responses)
    ]
    # The third item is intentionally malformed.
    tables["work_items"] = [
        work_item(1),
        work_item(2, run="run-1"),
        work_item(3, CREDIT_DETAILS="junk"),
        work_item(4, campaign="PROMOTION_EXPIRY", CG_PHONE_NBR=""),
    ]
    return tables


# Query name -> (space-separated columns to select, all expected rows).
EXPECTED = {
    "valid_promo_ids": ("activity_seq", [0, 1, 2, 3, 4, 5, 6]),
    "first_credits_on": ("activity_seq", [0, 1, 2, 3, 4, 6, 7]),
    "keep_trade_ins": ("activity_seq", [0, 1, 2, 3, 4, 5]),
    "drop_ever_expired": ("activity_seq", [0, 1, 3, 4, 5]),
    "join_subscription": ("activity_seq", [0, 1, 2, 3, 5, 6, 7]),
    "loaded_between": ("line_id", [0, 1, 3]),
    "completed_promotions": ("line_id", [0, 1, 1]),
    "drop_soft_deleted": ("line_id", [0, 1, 2, 3]),
    "latest_versions": (
        "line_id deleted_ind",
        [(0, None), (1, "y"), (2, None), (3, None)],
    ),
    "current_statements": ("acct_id balance_due", [(1, 200)]),
    "wireless_contacts": ("ban", ["1001", "1001"]),
    "join_bill_cycle": ("ban bill_close_day", [("1001", 20)] * 3 + [("2002", 20)]),
    "join_statement": ("line_id", [0, 1, 2]),
    "attach_contacts": (
        "ban cg_email",
        [("1001", "ada@example.com")] * 3 + [("2002", None)],
    ),
    "attach_platform": (
        "line_id platform_handler",
        [(0, "shop-portal"), (1, "shop-portal"), (2, "shop-portal")],
    ),
    "line_details": ("srv_accs_id copies", [(0, 2), (1, 2)]),
    "credit_account_summary": (
        "ban current_credit_count detail_total",
        [("1001", 2, -20)],
    ),
    "promo_account_summary": (
        "ban completed_promo_count current_bill_month_year",
        [("1001", 2, "Aug 2026")],
    ),
    "latest_contact": ("history_id", ["h3"]),
    "classify_deliveries": (
        "answer_class",
        ["PERMANENT", "RETRYABLE", "SUCCESS", "SUCCESS", "SUCCESS"],
    ),
    "credit_exclusion_reasons": (
        "reason activity_count credit_total",
        [
            ("ELIGIBLE", 2, -20),
            ("EVER_EXPIRED", 1, -10),
            ("NOT_FIRST_CREDIT", 1, -10),
            ("NOT_TRADE_IN", 2, -20),
            ("NO_ELIGIBLE_LINE", 1, -10),
            ("OTHER_SYSTEM", 1, -10),
        ],
    ),
    "expiry_exclusion_reasons": (
        "load_date reason transaction_count",
        [
            (date(2026, 8, 1), "NOT_COMPLETED", 1),
            (date(2026, 9, 4), "ELIGIBLE", 2),
            (date(2026, 9, 4), "NOT_COMPLETED", 1),
            (date(2026, 9, 5), "DELETED", 1),
        ],
    ),
    "lookup_inflation_audit": ("*", [("1001", 4, 2, -40, -20)]),
    "withdrawn_completions": (
        "line_id finding withdrawn_ts",
        [(1, "DELETED", datetime(2026, 9, 5))],
    ),
    "campaign_overlap": ("*", [("1001", "BOTH", 4, 2, -40, -20, -20)]),
    "contact_reachability": ("*", [(1, 1, 0, 1, 0, 0, 0)]),
    "top_organizations_losing_credit": ("*", [(1, 1, "7", 1, 2, 20)]),
    "suppression_breach_audit": ("run_id previous_run_id gap_hours", [("b", "a", 50)]),
    "contact_frequency_report": (
        "contact_count campaign_count max_in_7_days min_gap_days",
        [(3, 1, 2, 2)],
    ),
    "half_delivered_work": ("*", [("a:C:1001", "sms", 2, 404, False)]),
    "reconcile_history_with_deliveries": (
        "*",
        [
            ("b:C:1001-email", 1, 0, "NEVER_DELIVERED"),
            ("c:C:1001-email", 1, 2, "SENT_TWICE"),
        ],
    ),
    "late_load_profile": (
        "*",
        [("pending_activity", 0, 6, 0.75), ("pending_activity", 3, 2, 1.0)],
    ),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("example"), build_example_tables())


@pytest.fixture(scope="module")
def results(spark, data_dir):
    def collect_sorted_rows(name):
        rows = (
            QUERIES[name](spark, data_dir).select(*EXPECTED[name][0].split()).collect()
        )
        return sorted(row if len(row) > 1 else row[0] for row in rows)

    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(collect_sorted_rows, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(results, name):
    assert results[name].result() == EXPECTED[name][1]


def test_triage_writes_each_rejected_item_with_its_reason(
    spark, data_dir, folder, monkeypatch
):
    monkeypatch.setattr(messages, "scratch_folder", lambda *_: f"{folder}/written")
    messages.triage_work_items(spark, data_dir)
    rejected_df = spark.read.parquet(f"{folder}/written").select(
        "message_seq", "verdict", "reason"
    )
    assert sorted(rejected_df.collect()) == [
        (2, "DUPLICATE", "DUPLICATE"),
        (3, "INVALID", "BAD_DETAILS"),
    ]


@pytest.mark.parametrize(
    ("name", "count"),
    [("credit_payloads", 2), ("expiry_payloads", 1), ("message_review_sample", 3)],
)
def test_payload_files_contain_one_line_per_returned_message(
    spark, data_dir, folder, monkeypatch, name, count
):
    monkeypatch.setattr(messages, "scratch_folder", lambda *_: f"{folder}/written")
    keys = [row.transaction_id for row in QUERIES[name](spark, data_dir).collect()]
    lines = [
        line
        for part in Path(folder, "written").glob("part-*")
        for line in part.read_text().splitlines()
    ]
    assert len(lines) == len(keys) == count and all(
        any(key in line for line in lines) for key in keys
    )
