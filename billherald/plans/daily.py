"""A scheduled run that produces notifications directly from the source tables, without a queue."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit, monotonically_increasing_id

from billherald.operators.outcomes import outcome_counts
from billherald.operators.work import ACCEPTED, union_work, work_items
from billherald.plans.campaigns import Campaign
from billherald.plans.gather import COMPLETED
from billherald.plans.processing import Processor
from billherald.session import run_concurrently, scratch_scope
from billherald.settings import Run
from billherald.sources.warehouse import Warehouse


def run_campaigns(warehouse: Warehouse, processor: Processor, run: Run) -> None:
    """Notify the candidates of the processor's active campaigns. Idempotent for a given run ID.

    Candidates without a BAN are dropped. Each campaign gets a row in the runs table, even if it has no candidates.
    """
    store = processor.store
    active_campaigns = [
        campaign for campaign in processor.campaigns if campaign.settings.active_flag
    ]
    if not active_campaigns or store.runs.has(run.run_id):
        return
    metadata_columns = {
        "message_seq": monotonically_increasing_id(),
        "enqueued_ts": lit(run.now),
        "verdict": lit(ACCEPTED),
        "problem": lit(None).cast("string"),
    }
    with scratch_scope(store.spark):
        item_dfs = run_concurrently(
            store.spark,
            *(
                partial(_build_campaign_items, warehouse, campaign, run)
                for campaign in active_campaigns
            ),
        )
        counts = outcome_counts(
            processor.notify(
                run.run_id,
                union_work(item_dfs).withColumns(metadata_columns),
                queued=False,
            )
        )
    runs = store.spark.range(1).select(
        lit(run.run_id).alias("run_id"),
        explode(lit([campaign.campaign_id for campaign in active_campaigns])).alias(
            "campaign_id"
        ),
        lit(run.now).alias("run_ts"),
        lit(COMPLETED).alias("status"),
    )
    store.runs.append(
        run.run_id, runs.join(counts, ["run_id", "campaign_id"], "left").fillna(0)
    )


def _build_campaign_items(
    warehouse: Warehouse, campaign: Campaign, run: Run
) -> DataFrame:
    candidates = campaign.briefs(warehouse, run).selectExpr(
        "*", "candidate.ban", "candidate.acct_id AS account_id"
    )
    return work_items(
        candidates.filter("ban != ''"),
        run.run_id,
        campaign.campaign_id,
        campaign.settings.domain_name,
    )
