"""Example run parameters, keys and inputs shared by the built-in queries."""

import uuid
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from billherald.operators.work import filter_accepted, triage_items
from billherald.settings import Run
from billherald.sources.relational import RelationalHistory, resolve_jdbc_url
from billherald.sources.warehouse import Warehouse

RUN = Run(
    run_id="run-1",
    now=datetime(2026, 9, 5, 8, tzinfo=timezone.utc),
    activity_date=date(2026, 9, 2),
    load_date=date(2026, 9, 4),
)

# Dummy keys for examples only. Production jobs receive their keys as arguments.
HASH_KEY = b"test-secret"
NEXT_HASH_KEY = b"next-secret"
WORK_KEY = b"0123456789abcdef"
OTHER_DOMAINS_KEY = b"fedcba9876543210"


def accepted_items(
    spark: SparkSession, data_dir: str, campaign_id: str | None = None
) -> DataFrame:
    """Return the queued items that pass triage, each with its candidate summary."""
    return filter_accepted(
        triage_items(Warehouse(spark, data_dir).table("work_items")), campaign_id
    )


def new_history_table(spark: SparkSession) -> RelationalHistory:
    """Return a uniquely named history table in the session's database, so examples never write to the real one."""
    return RelationalHistory(
        spark, resolve_jdbc_url(spark), f"example_history_{uuid.uuid4().hex[:8]}"
    )
