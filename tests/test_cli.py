"""End-to-end tests for the CLI commands, from arguments to output tables."""

import pytest

from billherald import cli
from billherald.queries.example import HASH_KEY, NEXT_HASH_KEY, WORK_KEY
from billherald.sources.relational import (
    URL_SETTING,
    RelationalHistory,
    resolve_jdbc_url,
)
from billherald.sources.schemas import TABLES
from billherald.sources.tables import DayTable
from tests.builders import contact, build_single_account_tables
from tests.support import session_settings, write_tables

RUN_ARGS = "--run-id run-1 --now 2026-09-05T08:00 --activity-date 2026-09-02 --load-date 2026-09-04"


@pytest.fixture
def run(spark, folder, monkeypatch, capsys):
    monkeypatch.setenv(cli.HASH_KEY_VARIABLE, HASH_KEY.decode())
    monkeypatch.setenv(cli.WORK_KEY_VARIABLE, WORK_KEY.decode())
    write_tables(f"{folder}/tables", build_single_account_tables(lines=2))

    def run_command(command_line):
        cli.main(command_line.replace("~", folder).split())
        return capsys.readouterr().out

    return run_command


def test_dry_run_reads_exported_audience(run):
    assert "1 candidates" in run(
        "export-audience --tables ~/tables --campaign PROMOTION_EXPIRY --day 2026-09-04 --out ~/a"
    )
    assert "1 payloads" in run(
        "dry-run --campaign PROMOTION_EXPIRY --files ~/a/csv --out ~/b --run-id m --day 2026-09-05"
    )


def test_daily_run_resend_catalog_backfill_and_query(spark, run, folder):
    assert (
        run(f"daily-run --tables ~/tables --store ~/store {RUN_ARGS}").count(
            "COMPLETED"
        )
        == 2
    )
    assert "PROMOTION_EXPIRY" in run(
        "resend --store ~/store --run-id again --now 2026-09-06"
    )
    for name in TABLES:
        spark.read.parquet(
            f"{folder}/tables/{name}.parquet"
        ).createOrReplaceGlobalTempView(name)
    run(
        "backfill --catalog --tables global_temp --campaign PROMOTION_EXPIRY --out ~/days --first 2026-09-01"
    )
    assert (
        DayTable(spark, f"{folder}/days", "load_date")
        .read()
        .first()
        .completed_promo_count
        == 2
    )
    assert "ada@example.com" in run(
        "query --name account_contact_book --tables ~/tables"
    )


def test_exits_when_work_key_is_missing(run, monkeypatch):
    monkeypatch.delenv(cli.WORK_KEY_VARIABLE)
    with pytest.raises(SystemExit, match=cli.WORK_KEY_VARIABLE):
        run("process --queue ~/queue --store ~/store")


def test_database_requires_url_and_copy_history_is_idempotent(spark, run, folder):
    with pytest.raises(SystemExit, match=URL_SETTING):
        run("process --queue ~/queue --store ~/store --history-in database")
    write_tables(folder, {"contact_history": [contact("1"), contact("2")]})
    with session_settings(spark, {URL_SETTING: resolve_jdbc_url(spark)}):
        outputs = [
            run("copy-history --history ~/contact_history.parquet") for _ in range(2)
        ]
    assert outputs == ["2 rows added\n", "0 rows added\n"]


def test_rekey_updates_history_stored_in_database(spark, run, folder, monkeypatch):
    monkeypatch.setenv(cli.NEW_HASH_KEY_VARIABLE, NEXT_HASH_KEY.decode())
    write_tables(
        folder, {"contact_history": [contact("1"), contact("2", "closed account")]}
    )
    database = RelationalHistory(spark, resolve_jdbc_url(spark))
    with session_settings(spark, {URL_SETTING: database.url}):
        run("copy-history --history ~/contact_history.parquet")
        assert "1 hashes" in run(
            "rekey --store ~/store --tables ~/tables --run-id rotation --out ~/unmatched"
        )
    assert {row.rotation_id for row in database.rotations().collect()} == {
        "rotation",
        None,
    }
