"""Gather stage: publish candidates from the warehouse or from files to the queue as work items."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, current_timestamp, lit, when

from billherald.operators.rollup import Audience
from billherald.operators.work import work_items
from billherald.plans.campaigns import STANDARD_CAMPAIGNS, Campaign, active_campaigns
from billherald.plans.queue import WorkQueue
from billherald.session import run_concurrently, scratch_scope
from billherald.settings import DEFAULT_DOMAIN, Run
from billherald.sources.exports import (
    campaign_from_file_name,
    candidate_to_json,
    read_json_files,
    split_json_files,
)
from billherald.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

COMPLETED, FAILED = "COMPLETED", "FAILED"


def gather(
    warehouse: Warehouse, queue: WorkQueue, campaign: Campaign, run: Run
) -> None:
    """Publish one work item per campaign candidate and record the run.

    Inactive campaigns are skipped. A failure is recorded as a FAILED run and re-raised. Publishing is
    idempotent: a retried run publishes only if it has not already done so.

    Each item embeds the full candidate record, regardless of size.
    """
    if not campaign.settings.active_flag:
        log.info("Campaign %s is inactive and gathers nothing", campaign.campaign_id)
        return
    load_id = f"{run.run_id}:{campaign.campaign_id}"
    id_columns = {"run_id": lit(run.run_id), "campaign_id": lit(campaign.campaign_id)}
    run_columns = {
        **id_columns,
        "start_ts": lit(datetime.now(timezone.utc)),
        "end_ts": current_timestamp(),
    }
    try:
        if not queue.items.has(load_id):
            contexts = _to_source_contexts(campaign.candidates(warehouse, run))
            envelopes = work_items(
                contexts,
                run.run_id,
                campaign.campaign_id,
                campaign.settings.domain_name,
            )
            queue.publish_work(load_id, envelopes, run.now)
    except Exception as error:
        # Record only the exception type, since the message may contain customer data.
        failure = {
            "status": lit(FAILED),
            "published_count": lit(0),
            "error": lit(type(error).__name__),
        }
        queue.runs.append(
            f"{load_id}:{uuid.uuid4().hex}",
            queue.spark.range(1).withColumns({**run_columns, **failure}),
        )
        raise
    published_count = queue.items.read([load_id]).agg(
        count("*").alias("published_count")
    )
    queue.runs.append(
        load_id, published_count.withColumns({**run_columns, "status": lit(COMPLETED)})
    )


def gather_domain(
    warehouse: Warehouse,
    queue: WorkQueue,
    run: Run,
    campaigns: Sequence[Campaign] = STANDARD_CAMPAIGNS,
    domain_name: str = DEFAULT_DOMAIN,
) -> None:
    """Run :func:`gather` concurrently for a domain's active campaigns. If one fails, the others still publish."""
    active = active_campaigns(campaigns, domain_name)
    run_concurrently(
        queue.spark,
        *(partial(gather, warehouse, queue, campaign, run) for campaign in active),
    )


def _to_source_contexts(audience: Audience | DataFrame) -> DataFrame:
    candidates, layout = (
        (audience.nested(), audience.layout)
        if isinstance(audience, Audience)
        else (audience, None)
    )
    account_id = col("acct_id") if "acct_id" in candidates.columns else lit(None)
    return candidates.select(
        "ban",
        account_id.cast("string").alias("account_id"),
        candidate_to_json(candidates, layout).alias("source_context"),
    )


def gather_json_texts(
    files: DataFrame,
    queue: WorkQueue,
    load_id: str,
    now: datetime,
    domain_name: str = DEFAULT_DOMAIN,
) -> None:
    """Publish every object in each JSON file, valid or not. Each file is recorded as a run with its name as the ID.

    A file that is not a complete array of objects publishes nothing and is recorded as FAILED.
    """
    _gather_entries(partial(split_json_files, files), queue, load_id, now, domain_name)


def gather_json_files(path: str, queue: WorkQueue, load_id: str, now: datetime) -> None:
    """Like :func:`gather_json_texts`, but read files of any size from ``path``. Raise if the path does not exist."""
    _gather_entries(
        partial(read_json_files, queue.spark, path), queue, load_id, now, DEFAULT_DOMAIN
    )


def _gather_entries(
    read_entries: Callable[[], DataFrame],
    queue: WorkQueue,
    load_id: str,
    now: datetime,
    domain_name: str,
) -> None:
    start_ts = datetime.now(timezone.utc)
    with scratch_scope(queue.spark):
        entries = read_entries()
        contexts = entries.filter("entry IS NOT NULL").selectExpr(
            "file_name",
            "ids.BAN AS ban",
            "ids.ACCT_ID AS account_id",
            "entry AS source_context",
        )
        queue.publish_work(
            load_id,
            work_items(
                contexts, col("file_name"), campaign_from_file_name(), domain_name
            ),
            now,
        )
        queue.runs.append(load_id, _build_file_runs(entries, start_ts))


def _build_file_runs(entries: DataFrame, start_ts: datetime) -> DataFrame:
    file_stats = entries.groupBy("file_name").agg(
        bool_or("readable").alias("readable"),
        count("record_id").alias("published_count"),
    )
    is_readable = col("readable")
    run_columns = {
        "run_id": col("file_name"),
        "campaign_id": campaign_from_file_name(),
        "status": when(is_readable, COMPLETED).otherwise(FAILED),
        "error": when(~is_readable, "Not a complete JSON array of objects"),
        "start_ts": lit(start_ts),
        "end_ts": current_timestamp(),
    }
    return file_stats.withColumns(run_columns)
