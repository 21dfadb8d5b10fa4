"""Tests for campaign settings and for publishing work items to the encrypted queue."""

import json
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from billherald.operators.candidates import parse_source_contexts
from billherald.operators.work import STANDARD_ROUTES, unpack_work
from billherald.plans.campaigns import (
    CREDIT_CAMPAIGN,
    EXPIRY_CAMPAIGN,
    active_campaigns,
    configure_campaigns,
)
from billherald.plans.gather import gather, gather_domain, gather_json_files
from billherald.plans.queue import WorkQueue
from billherald.queries.example import OTHER_DOMAINS_KEY, RUN, WORK_KEY
from billherald.settings import read_settings
from billherald.sources.warehouse import Warehouse
from tests.builders import build_single_account_tables, work_item
from tests.fake_service import stopped_at
from tests.support import evaluate_expression, make_df, write_tables


@pytest.fixture
def warehouse(spark, folder):
    return Warehouse(
        spark,
        write_tables(
            f"{folder}/tables", build_single_account_tables(lines=20, profiles=2)
        ),
    )


@pytest.fixture
def queue(spark, folder):
    return WorkQueue(spark, f"{folder}/queue", WORK_KEY)


def runs(queue, key_column="campaign_id"):
    return sorted(
        queue.runs.read().select(key_column, "status", "published_count").collect()
    )


def test_settings_apply_defaults_and_ignore_unknown_entries(spark, tmp_path):
    entries = [
        {
            "campaign_id": "PENDING_CREDITS",
            "active_flag": True,
            "suppression_window_days": None,
            "colour": "red",
        },
        {"campaign_id": "PROMOTION_EXPIRY"},
        {"campaign_id": "NO_SUCH_QUERY", "active_flag": True},
    ]
    (tmp_path / "settings.json").write_text(json.dumps(entries, indent=1))
    campaigns = configure_campaigns(
        read_settings(spark, str(tmp_path / "settings.json"))
    )
    assert (
        active_campaigns(campaigns) == [CREDIT_CAMPAIGN]
        and active_campaigns(campaigns, "PAYMENTS") == []
    )
    assert (
        campaigns[0].settings.suppression_window_days,
        campaigns[0].settings.domain_name,
    ) == (30, "BILLING")


@pytest.mark.parametrize(
    "entry", [{"active_flag": "false"}, {"suppression_window_days": 0}]
)
def test_invalid_settings_are_rejected(entry):
    with pytest.raises(ValueError):
        configure_campaigns([{"campaign_id": "PENDING_CREDITS", **entry}])


def test_gather_skips_inactive_campaign(warehouse, queue):
    gather(
        warehouse,
        queue,
        *configure_campaigns([{"campaign_id": "PENDING_CREDITS"}]),
        RUN,
    )
    assert queue.readable().count() == 0 and runs(queue) == []


def test_failed_gather_is_recorded_and_restart_is_idempotent(warehouse, queue):
    broken = replace(
        CREDIT_CAMPAIGN,
        candidates=lambda tables, run: tables.table("accounts").select(
            "no_such_column"
        ),
    )
    with pytest.raises(AnalysisException):
        gather_domain(warehouse, queue, RUN, [broken, EXPIRY_CAMPAIGN])
    assert runs(queue) == [
        ("PENDING_CREDITS", "FAILED", 0),
        ("PROMOTION_EXPIRY", "COMPLETED", 1),
    ]
    with stopped_at("runs", published=False):
        gather_domain(warehouse, queue, RUN)
    gather_domain(warehouse, queue, RUN)
    assert (
        runs(queue)[0] == ("PENDING_CREDITS", "COMPLETED", 1) and len(runs(queue)) == 3
    )
    ordered_items = queue.readable().orderBy("message_seq").collect()
    assert [row.campaign_id for row in ordered_items] == [
        "PROMOTION_EXPIRY",
        "PENDING_CREDITS",
    ]


def test_candidate_fields_cannot_override_detail_count_and_total(spark):
    item = work_item(
        1,
        CREDIT_DETAILS=[{"CREDIT_AMOUNT": -10}],
        DETAIL_TOTAL=-999,
        STORED_DETAIL_TOTAL=-999,
    )
    candidate = (
        parse_source_contexts(make_df(spark, "work_items", [item]), STANDARD_ROUTES)
        .first()
        .candidate
    )
    assert (candidate.detail_count, candidate.detail_total) == (1, -10)


def test_each_json_file_is_recorded_as_separate_run(queue, tmp_path):
    # The last file is deliberately truncated.
    files = {
        "credits_a.json": '[{"BAN": "007"},\n {"ACCT_ID": 5}]',
        "expiry_b.json": "[ ]\n",
        "expiry_c.json": '[{"BAN"',
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    for _ in range(2):
        gather_json_files(f"{tmp_path}/*.json", queue, "files", RUN.now)
    assert runs(queue, "run_id") == [
        ("credits_a.json", "COMPLETED", 2),
        ("expiry_b.json", "COMPLETED", 0),
        ("expiry_c.json", "FAILED", 0),
    ]
    keys = sorted(row.idempotency_key for row in queue.readable().collect())
    assert keys == [
        "credits_a.json:PENDING_CREDITS:007",
        "credits_a.json:PENDING_CREDITS:5",
    ]
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        gather_json_files(f"{tmp_path}/missing.json", queue, "more", RUN.now)


def test_queue_encrypts_customer_data_and_quarantines_undecryptable_items(
    spark, queue, folder
):
    items = make_df(
        spark,
        "work_items",
        [work_item(1, "90001234"), {**work_item(2), "domain_name": "PAYMENTS"}],
    )
    stored = WorkQueue(
        spark, f"{folder}/queue", WORK_KEY, {"PAYMENTS": OTHER_DOMAINS_KEY}
    ).store("first", items)
    queue.set_aside("first", queue.decrypt(stored))
    assert dict(queue.decrypt(stored).select("message_seq", "ban").collect()) == {
        1: "90001234",
        2: None,
    }
    assert [row.message_seq for row in queue.quarantine.read().collect()] == [2]
    raw_data = str(stored.collect()).encode() + b"".join(
        file.read_bytes() for file in Path(folder).rglob("*.parquet")
    )
    assert not any(
        secret in raw_data for secret in (b"90001234", b"example.com", WORK_KEY)
    )


def test_unknown_envelope_fields_are_dropped(spark):
    (envelope,) = evaluate_expression(
        spark, unpack_work, ['{"run_id": "run-1", "colour": "red"}']
    )
    assert envelope["run_id"] == "run-1" and "colour" not in envelope
