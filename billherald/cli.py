"""Command-line interface for scheduled and manual runs.

Secret keys are read from environment variables because command-line arguments are visible to other users on the host.
"""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from billherald.functions.times import EPOCH
from billherald.operators.outcomes import outcome_counts
from billherald.plans import audiences, gather
from billherald.plans.campaigns import STANDARD_CAMPAIGNS, Campaign, configure_campaigns
from billherald.plans.daily import run_campaigns
from billherald.plans.dry_run import DryRun
from billherald.plans.maintenance import compact_store, rekey_history
from billherald.plans.processing import Processor
from billherald.plans.queue import WorkQueue
from billherald.plans.store import NotificationStore
from billherald.queries.catalog import QUERIES
from billherald.session import build_session, scratch_scope
from billherald.settings import (
    DEFAULT_BILLING_SYSTEM,
    DEFAULT_DOMAIN,
    PENDING_CREDITS,
    Run,
    read_settings,
)
from billherald.sources.relational import URL_SETTING, RelationalHistory
from billherald.sources.schemas import TABLES, to_ddl
from billherald.sources.transports import get_configured_transport
from billherald.sources.warehouse import CatalogWarehouse, Warehouse, bucket_tables
from billherald.streaming.work import ProcessWork

HASH_KEY_VARIABLE = "BILLHERALD_HASH_KEY"
NEW_HASH_KEY_VARIABLE = "BILLHERALD_NEW_HASH_KEY"
WORK_KEY_VARIABLE = "BILLHERALD_WORK_KEY"


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


OPTIONS = {
    "tables": dict(help="folder of the input tables"),
    "catalog": dict(
        action="store_true",
        help="take --tables as the namespace of a Spark catalog instead",
    ),
    "namespace": dict(help="name of a new namespace in the session's catalog"),
    "buckets": dict(
        type=int, help="buckets per table; about one for each 256 MB of subscriptions"
    ),
    "out": dict(help="folder to write to"),
    "queue": dict(help="folder of the work queue"),
    "store": dict(help="folder of the processor's tables"),
    "files": dict(help="a file, folder or pattern of candidate files"),
    "history": dict(
        help="Parquet table of contacts made by other means, which also suppress"
    ),
    "history-in": dict(
        choices=["ledger", "database"],
        help=f"where contacts are kept; by default the database if {URL_SETTING} is set",
    ),
    "settings": dict(help="JSON file with the campaigns' settings"),
    "campaign": dict(choices=[campaign.campaign_id for campaign in STANDARD_CAMPAIGNS]),
    "domain": dict(default=DEFAULT_DOMAIN),
    "run-id": dict(
        help="names the run; a run that is started again adds nothing twice"
    ),
    "now": dict(type=_parse_timestamp, help="time of the run"),
    "since": dict(
        type=_parse_timestamp,
        default=EPOCH,
        help="leave alone what was queued before this time",
    ),
    "day": dict(type=date.fromisoformat),
    "first": dict(type=date.fromisoformat, default=date.min, help="first day"),
    "last": dict(type=date.fromisoformat, default=date.max, help="last day"),
    "activity-date": dict(
        type=date.fromisoformat, help="day on which the credits were added"
    ),
    "load-date": dict(
        type=date.fromisoformat,
        help="day on which the promotion transactions were loaded",
    ),
    "billing-system": dict(type=int, default=DEFAULT_BILLING_SYSTEM),
    "collapse-lookups": dict(
        action="store_true", help="let no second profile or platform row double a line"
    ),
    "limit": dict(
        type=int, default=0, help="lines to take from each file; 0 takes all"
    ),
    "multiline": dict(
        action="store_true", help="allow line breaks inside quoted fields"
    ),
    "interval": dict(
        help="keep running and look for work this often, as in '10 minutes'"
    ),
    "name": dict(choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"),
}
_RUN_OPTIONS = ("run-id", "now", "activity-date", "load-date")
_PROCESSOR_OPTIONS = ("history", "history-in", "settings")
_AUDIENCE_OPTIONS = ("catalog", "billing-system", "collapse-lookups")


def _key(env_var: str) -> bytes:
    if not os.environ.get(env_var):
        raise SystemExit(f"Set the environment variable {env_var}")
    return os.environ[env_var].encode()


def _select_campaigns(spark: SparkSession, args: Namespace) -> list[Campaign]:
    campaigns = (
        configure_campaigns(read_settings(spark, args.settings))
        if args.settings
        else STANDARD_CAMPAIGNS
    )
    selected = [
        campaign
        for campaign in campaigns
        if vars(args).get("campaign") in (None, campaign.campaign_id)
    ]
    if not selected:
        raise SystemExit("The settings name no such campaign")
    return selected


def _run(args: Namespace) -> Run:
    return Run(
        args.run_id,
        args.now,
        args.activity_date,
        args.load_date,
        args.billing_system,
        args.collapse_lookups,
    )


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return (CatalogWarehouse if args.catalog else Warehouse)(spark, args.tables)


def _create_work_queue(spark: SparkSession, args: Namespace) -> WorkQueue:
    return WorkQueue(spark, args.queue, _key(WORK_KEY_VARIABLE))


def _read_contact_history(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(to_ddl(TABLES["contact_history"])).parquet(args.history)


def _database(spark: SparkSession) -> RelationalHistory:
    if not (url := spark.conf.get(URL_SETTING, None)):
        raise SystemExit(f"Set {URL_SETTING} to the JDBC URL of the database")
    return RelationalHistory(spark, url)


def _resolve_history_database(
    spark: SparkSession, args: Namespace
) -> RelationalHistory | None:
    use_database = (
        args.history_in == "database"
        if args.history_in
        else spark.conf.get(URL_SETTING, None)
    )
    return _database(spark) if use_database else None


def _create_processor(spark: SparkSession, args: Namespace) -> Processor:
    return Processor(
        NotificationStore(spark, args.store),
        _key(HASH_KEY_VARIABLE),
        get_configured_transport(spark),
        _select_campaigns(spark, args),
        prior_history=_read_contact_history(spark, args) if args.history else None,
        shared_history=_resolve_history_database(spark, args),
    )


def export_audience(spark: SparkSession, args: Namespace) -> None:
    """Export one day's audience to Parquet and CSV."""
    build_audience = (
        audiences.credit_audience
        if args.campaign == PENDING_CREDITS
        else audiences.expiry_audience
    )
    audience = build_audience(
        _create_warehouse(spark, args),
        args.day,
        args.day,
        args.billing_system,
        args.collapse_lookups,
    )
    print(
        f"{audiences.export_audience(audience, args.out).count()} candidates written to {args.out}"
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill audiences for a date range."""
    is_credit_campaign = args.campaign == PENDING_CREDITS
    run_backfill = (
        audiences.backfill_credit_audiences
        if is_credit_campaign
        else audiences.backfill_expiry_audiences
    )
    run_backfill(
        _create_warehouse(spark, args),
        args.out,
        args.first,
        args.last,
        args.billing_system,
    )


def bucket(spark: SparkSession, args: Namespace) -> None:
    """Register the input tables in a new namespace for use with --catalog, bucketing subscriptions and accounts."""
    bucket_tables(Warehouse(spark, args.tables), args.namespace, args.out, args.buckets)


def gather_tables(spark: SparkSession, args: Namespace) -> None:
    """Publish audiences to the work queue for all active campaigns or a selected one."""
    queue = _create_work_queue(spark, args)
    gather.gather_domain(
        _create_warehouse(spark, args),
        queue,
        _run(args),
        _select_campaigns(spark, args),
        args.domain,
    )
    runs = queue.runs.read()
    runs.filter(runs.run_id == args.run_id).show(truncate=False)


def gather_files(spark: SparkSession, args: Namespace) -> None:
    """Publish candidates from JSON files to the work queue."""
    queue = _create_work_queue(spark, args)
    gather.gather_json_files(args.files, queue, args.run_id, args.now)
    queue.runs.read([args.run_id]).show(truncate=False)


def process(spark: SparkSession, args: Namespace) -> None:
    """Process the work queue: apply suppression, send notifications and record the outcomes."""
    queue = _create_work_queue(spark, args)
    ProcessWork(_create_processor(spark, args), queue).follow(
        queue.items, args.interval
    ).awaitTermination()


def resend(spark: SparkSession, args: Namespace) -> None:
    """Resend messages from earlier runs that are pending or have exhausted their retries, rechecking suppression."""
    outcome_counts(
        _create_processor(spark, args).resend(args.run_id, args.now, args.since)
    ).show(truncate=False)


def redrive(spark: SparkSession, args: Namespace) -> None:
    """After an outage, redrive dead letters that exhausted their retries and count those that remain."""
    processor = _create_processor(spark, args)
    processor.redrive(args.run_id, args.now, args.since)
    processor.store.dead_letters.read().groupBy(
        "campaign_id", "result", "last_status"
    ).count().show(truncate=False)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a store's small loads and list the superseded paths."""
    report = compact_store(NotificationStore(spark, args.store))
    report.drop("superseded").show(truncate=False)
    for table in report.collect():
        for path in table.superseded:
            print(f"No longer read: {path}")


def rekey(spark: SparkSession, args: Namespace) -> None:
    """Rotate the contact history's hashing key and export the hashes that match no known account."""
    store = NotificationStore(spark, args.store)
    keys = (_key(HASH_KEY_VARIABLE), _key(NEW_HASH_KEY_VARIABLE))
    if unfinished_runs := store.unfinished():
        raise SystemExit(
            f"Run {sorted(unfinished_runs)} to the end under the old key first"
        )
    bans = _create_warehouse(spark, args).table("accounts").select("ban")
    if store.intake.has_loads():
        bans = bans.union(store.intake.read().select("ban"))
    rekey_history(
        _resolve_history_database(spark, args) or store.ledger, args.run_id, bans, *keys
    ).write.parquet(args.out)
    print(
        f"{spark.read.parquet(args.out).count()} hashes match no known account; they are listed in {args.out}"
    )


def copy_history(spark: SparkSession, args: Namespace) -> None:
    """Copy external contact history into the database, skipping existing rows."""
    print(f"{_database(spark).append(_read_contact_history(spark, args))} rows added")


def daily_run(spark: SparkSession, args: Namespace) -> None:
    """Send notifications directly from the input tables, bypassing the work queue."""
    processor = _create_processor(spark, args)
    run_campaigns(_create_warehouse(spark, args), processor, _run(args))
    runs = processor.store.runs.read()
    runs.filter(runs.run_id == args.run_id).show(truncate=False)


def dry_run(spark: SparkSession, args: Namespace) -> None:
    """Generate payload files from CSV exports without sending or recording anything."""
    job = DryRun(
        _select_campaigns(spark, args)[0], args.out, args.run_id, args.day, args.limit
    )
    print(
        f"{job.over_files(spark, args.files, args.multiline).count()} payloads written to {args.out}/payloads"
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query and either show its first rows or write the full result to Parquet."""
    result = QUERIES[args.name](spark, args.tables)
    if args.out:
        result.write.parquet(args.out)
    else:
        result.show()


# Command name -> (handler, required options, optional options).
COMMANDS: dict[
    str, tuple[Callable[[SparkSession, Namespace], None], Sequence[str], Sequence[str]]
] = {
    "export-audience": (
        export_audience,
        ("tables", "campaign", "day", "out"),
        _AUDIENCE_OPTIONS,
    ),
    "backfill": (
        backfill,
        ("tables", "campaign", "out"),
        ("first", "last", "catalog", "billing-system"),
    ),
    "bucket-tables": (bucket, ("tables", "namespace", "out", "buckets"), ()),
    "gather": (
        gather_tables,
        ("tables", "queue", *_RUN_OPTIONS),
        ("campaign", "domain", "settings", *_AUDIENCE_OPTIONS),
    ),
    "gather-files": (gather_files, ("files", "queue", "run-id", "now"), ()),
    "process": (process, ("queue", "store"), (*_PROCESSOR_OPTIONS, "interval")),
    "resend": (resend, ("store", "run-id", "now"), (*_PROCESSOR_OPTIONS, "since")),
    "redrive": (redrive, ("store", "run-id", "now"), (*_PROCESSOR_OPTIONS, "since")),
    "daily-run": (
        daily_run,
        ("tables", "store", *_RUN_OPTIONS),
        (*_PROCESSOR_OPTIONS, *_AUDIENCE_OPTIONS),
    ),
    "compact": (compact, ("store",), ()),
    "rekey": (rekey, ("store", "tables", "run-id", "out"), ("catalog", "history-in")),
    "copy-history": (copy_history, ("history",), ()),
    "dry-run": (
        dry_run,
        ("campaign", "files", "out", "run-id", "day"),
        ("limit", "multiline", "settings"),
    ),
    "query": (query, ("name", "tables"), ("out",)),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the command-line arguments by default) and run the selected command."""
    parser = ArgumentParser(
        prog="billherald",
        description="Billing audiences and customer notifications on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (action, required, optional) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for option in (*required, *optional):
            subparser.add_argument(
                f"--{option}", required=option in required, **OPTIONS[option]
            )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope(spark):
        args.action(spark, args)
