"""End-to-end queries that gather work items, send messages and record the results.

Unless stated otherwise, queries replay the delivery service's logged responses instead of sending messages.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timezone
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from billherald.functions.messages import extract_idempotency_key
from billherald.operators.candidates import parse_source_contexts
from billherald.operators.content import estimated_next_total, fan_out_channels
from billherald.operators.history import CONTACTED
from billherald.operators.skew import lookup
from billherald.operators.work import STANDARD_ROUTES
from billherald.plans.campaigns import (
    STANDARD_CAMPAIGNS,
    configure_campaigns,
    route_campaigns,
)
from billherald.plans.daily import run_campaigns
from billherald.plans.gather import gather_domain
from billherald.plans.lapsed_campaign import LAPSED_CAMPAIGN
from billherald.plans.maintenance import compact_store
from billherald.plans.queue import WorkQueue
from billherald.queries.example import (
    HASH_KEY,
    RUN,
    WORK_KEY,
    accepted_items,
    new_history_table,
)
from billherald.session import materialize, scratch_folder, scratch_scope
from billherald.settings import PENDING_CREDITS, PROMOTION_EXPIRY
from billherald.sources.transports import (
    DryRunTransport,
    NoOpTransport,
    ReplayTransport,
    Transport,
    get_configured_transport,
)
from billherald.sources.warehouse import Warehouse
from billherald.streaming.work import ProcessWork

CAMPAIGN_SETTINGS = (
    {"campaign_id": PENDING_CREDITS, "active_flag": True},
    {"campaign_id": PROMOTION_EXPIRY, "active_flag": True},
    {"campaign_id": "PLAN_CHANGE"},
)

RESEND_TIME = datetime(2026, 9, 7, tzinfo=timezone.utc)

DEAD_LETTER_COLUMNS = (
    *("transaction_id", "campaign_id", "moc", "dead_reason", "dead_response"),
    *("result", "attempts", "last_status", "last_response"),
)

LAPSE_RUNS = (
    replace(RUN, run_id="run-1", now=datetime(2026, 8, 1, tzinfo=timezone.utc)),
    replace(RUN, run_id="run-2", now=datetime(2026, 8, 29, tzinfo=timezone.utc)),
)


def _split_in_queue_order(items: DataFrame, quantiles: list[float]) -> list[DataFrame]:
    """Split items into consecutive batches at the given approximate quantiles of ``message_seq``."""
    boundaries = items.agg(percentile_approx("message_seq", quantiles)).first()[0] or [
        0
    ] * len(quantiles)
    after_boundary = [
        lit(True),
        *(col("message_seq") > boundary for boundary in boundaries),
        lit(False),
    ]
    return [
        items.filter(after_start & ~after_end)
        for after_start, after_end in pairwise(after_boundary)
    ]


def gather_campaign_work(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each active campaign's audience and return the work items read back from the queue."""
    queue = WorkQueue(spark, scratch_folder(spark, "queue"), WORK_KEY)
    gather_domain(
        Warehouse(spark, data_dir), queue, RUN, configure_campaigns(CAMPAIGN_SETTINGS)
    )
    return parse_source_contexts(queue.readable(), STANDARD_ROUTES).selectExpr(
        "run_id",
        "campaign_id",
        "domain_name",
        "ban",
        "idempotency_key",
        "correlation_id",
        "attempt_count",
        "manual_run",
        "int(candidate.detail_count) AS detail_count",
        "candidate.detail_total",
    )
