"""Queries that ingest candidates from CSV and JSON exports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, size, when

from billherald.functions.money import as_money
from billherald.functions.text import null_to_empty
from billherald.operators.candidates import parse_source_contexts
from billherald.operators.payloads import platform_name, format_yes_no
from billherald.operators.work import STANDARD_ROUTES, union_work
from billherald.plans.campaigns import CREDIT_CAMPAIGN, EXPIRY_CAMPAIGN, Campaign
from billherald.plans.gather import gather_json_texts
from billherald.plans.queue import WorkQueue
from billherald.queries.example import RUN, WORK_KEY
from billherald.session import scratch_folder
from billherald.sources.exports import (
    filter_exports,
    parse_json_entries,
    split_json_files,
    cast_candidates,
)
from billherald.sources.schemas import (
    CREDIT_LAYOUT,
    EXPIRY_LAYOUT,
    LAYOUTS,
    CandidateLayout,
)
from billherald.sources.warehouse import Warehouse

DRY_RUN_ID = "manual-run-1"
DRY_RUN_DAY = date(2026, 12, 15)
PREVIEW_LINES = 10


def _read_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return Warehouse(spark, data_dir).table("candidate_exports")


def read_candidates_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both campaigns' candidates from JSON exports, setting ``problem`` for malformed records and unreadable files."""

    def read_candidates(layout: CandidateLayout) -> DataFrame:
        entries = split_json_files(
            filter_exports(_read_exports(spark, data_dir), layout, ".json")
        )
        return cast_candidates(parse_json_entries(entries, layout), layout).select(
            "file_name",
            lit(layout.campaign_id).alias("campaign_id"),
            *(name for name in CREDIT_LAYOUT.fields if name in EXPIRY_LAYOUT.fields),
            when(isnull("problem"), size(layout.details_field)).alias("detail_count"),
            "problem",
        )

    return union_work(map(read_candidates, LAYOUTS))


def gather_from_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish candidates from the JSON exports and return the items read back from the queue."""
    queue = WorkQueue(spark, scratch_folder(spark, "queue"), WORK_KEY)
    gather_json_texts(
        _read_exports(spark, data_dir).filter(col("file_name").endswith(".json")),
        queue,
        RUN.run_id,
        RUN.now,
    )
    return parse_source_contexts(queue.readable(), STANDARD_ROUTES).select(
        "run_id",
        "campaign_id",
        "ban",
        null_to_empty("candidate.curr_fan_id").alias("fan"),
        null_to_empty("candidate.cg_first_nm").alias("first_name"),
        "idempotency_key",
        coalesce("candidate.detail_count", lit(0)).cast("int").alias("detail_count"),
    )
