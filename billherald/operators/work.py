"""Work items: the message envelopes that carry candidates from the gather job to the processor."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_json,
    get,
    lit,
    struct,
    to_json,
    when,
)

from billherald.functions.messages import derive_id, idempotency_key, extract_run_id
from billherald.functions.parsing import (
    UNLIMITED_STRING_OPTIONS,
    with_column_computed_once,
)
from billherald.functions.secrets import encrypt, try_decrypt
from billherald.operators.candidates import parse_source_contexts
from billherald.operators.skew import lookup, ensure_min_parallelism
from billherald.operators.validation import validate_contexts
from billherald.sources.schemas import LAYOUTS, TABLES, CandidateLayout, to_ddl

ACCEPTED = "ACCEPTED"
DUPLICATE = "DUPLICATE"
UNKNOWN_CAMPAIGN = "UNKNOWN_CAMPAIGN"
INVALID, MANUAL = "INVALID", "MANUAL"

# Columns that the queue adds to each envelope.
QUEUE_METADATA_COLUMNS = ("message_seq", "enqueued_ts")
ENVELOPE = {
    name: data_type
    for name, data_type in TABLES["work_items"].items()
    if name not in QUEUE_METADATA_COLUMNS
}
ENVELOPE_DEFAULTS = {
    "ban": "",
    "account_id": "",
    "attempt_count": 0,
    "manual_run": False,
}

STANDARD_ROUTES = {layout.campaign_id: layout for layout in LAYOUTS}

_MAX_PUSHDOWN_RUNS = 100


def work_items(
    df: DataFrame, run_id: Column | str, campaign_id: Column | str, domain_name: str
) -> DataFrame:
    """Add the envelope columns to rows that have a ``ban`` and an ``account_id``."""
    run_column = lit(run_id)
    campaign_column = lit(campaign_id)
    key = idempotency_key(run_column, campaign_column, col("ban"), col("account_id"))
    envelope = {
        "run_id": run_column,
        "campaign_id": campaign_column,
        "domain_name": lit(domain_name),
        "idempotency_key": key,
        "correlation_id": derive_id(key),
        "attempt_count": lit(0),
        "manual_run": lit(False),
    }
    return df.withColumns(envelope).fillna(ENVELOPE_DEFAULTS)


def union_work(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union several campaigns' DataFrames by name. Duplicates are kept, and missing columns are filled with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def serialize_envelope() -> Column:
    """Serialize an item's envelope to a JSON string."""
    return to_json(struct(*ENVELOPE))


def unpack_work(text: Column) -> Column:
    """Deserialize an envelope from a JSON string. Unknown keys are dropped."""
    return from_json(text, to_ddl(ENVELOPE), UNLIMITED_STRING_OPTIONS)


def encrypt_work_items(
    items: DataFrame, key: bytes, domain_keys: Mapping[str, bytes] | None = None
) -> DataFrame:
    """Encrypt each envelope into a ``body`` column, using its domain's key if there is one.

    Only the queue metadata columns and the run ID, as ``published_by``, remain in plaintext.
    """
    body = encrypt(serialize_envelope(), key)
    for domain_name, domain_key in (domain_keys or {}).items():
        body = when(
            col("domain_name") == domain_name, encrypt(serialize_envelope(), domain_key)
        ).otherwise(body)
    return items.select(
        *QUEUE_METADATA_COLUMNS, col("run_id").alias("published_by"), body.alias("body")
    )


def decrypt_work_items(encrypted: DataFrame, key: bytes) -> DataFrame:
    """Decrypt envelopes, filling nulls with defaults. ``body`` is retained only for rows not ``readable`` with the key."""
    envelope = col("envelope")
    is_readable = envelope.isNotNull()
    envelope_columns = (
        when(
            is_readable, coalesce(envelope[name], lit(ENVELOPE_DEFAULTS.get(name)))
        ).alias(name)
        for name in ENVELOPE
    )
    decrypted = with_column_computed_once(
        encrypted, "envelope", unpack_work(try_decrypt(col("body"), key))
    )
    body_cleared = decrypted.withColumn("body", when(~is_readable, col("body")))
    return body_cleared.select(
        *encrypted.columns, is_readable.alias("readable"), *envelope_columns
    )


def filter_readable_items(decrypted: DataFrame) -> DataFrame:
    """Keep the work items that :func:`decrypt_work_items` decrypted successfully."""
    return decrypted.filter("readable").select(*QUEUE_METADATA_COLUMNS, *ENVELOPE)


def with_key_run(items: DataFrame) -> DataFrame:
    """Add ``key_run``, the run ID in an item's idempotency key, which is used to prune the table of seen keys."""
    return items.withColumn("key_run", extract_run_id("idempotency_key"))


def _prune_to_batch_runs(seen: DataFrame, items: DataFrame) -> DataFrame:
    """If the batch has few runs, filter ``seen`` to them for Parquet pushdown. Equal keys always share a run ID."""
    runs = with_key_run(items).select("key_run").distinct().take(_MAX_PUSHDOWN_RUNS + 1)
    return (
        seen.filter(col("key_run").isin([row.key_run for row in runs]))
        if len(runs) <= _MAX_PUSHDOWN_RUNS
        else seen
    )


def find_duplicate_keys(items: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Return the duplicate idempotency keys, each with the ``first_seq`` of the item to keep.

    For a key already in ``seen`` (stored using :func:`with_key_run`), no item is kept and ``first_seq`` is null. Only
    two narrow columns are read, and only duplicate keys are returned, so the result is small relative to the input.
    """
    key_counts = items.groupBy("idempotency_key").agg(
        F.min("message_seq").alias("first_seq"), count("*").alias("times")
    )
    if seen is not None:
        # The batch is the build or broadcast side of the join, so the historical keys need no shuffle.
        seen_matches = _prune_to_batch_runs(seen, items).join(
            key_counts, "idempotency_key", "left_semi"
        )
        seen_flags = seen_matches.selectExpr(
            "idempotency_key", "true AS known"
        ).distinct()
        key_counts = key_counts.join(seen_flags, "idempotency_key", "left").selectExpr(
            "idempotency_key",
            "IF(known, NULL, first_seq) AS first_seq",
            "IF(known, times + 1, times) AS times",
        )
    return key_counts.filter("times > 1")


def mark_duplicates(items: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Add a ``duplicate`` flag using the result of :func:`find_duplicate_keys`."""
    is_duplicate = col("times").isNotNull() & ~col("message_seq").eqNullSafe(
        col("first_seq")
    )
    return (
        lookup(items, duplicate_keys, ["idempotency_key"])
        .withColumn("duplicate", is_duplicate)
        .drop("first_seq", "times")
    )


def dedupe_work(items: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Deduplicate items by idempotency key, keeping the entire first row of each key that is not in ``seen``."""
    return (
        mark_duplicates(items, find_duplicate_keys(items, seen))
        .filter("NOT duplicate")
        .select(*items.columns)
    )


def triage_items(
    items: DataFrame,
    routes: Mapping[str, CandidateLayout | None] = STANDARD_ROUTES,
    seen: DataFrame | None = None,
    extra_fields: Sequence[str] = (),
    required_fields: Sequence[str] = (),
) -> DataFrame:
    """Parse each item's candidate and assign a ``verdict``; ``problem`` holds the error for INVALID items.

    ``routes`` maps each known campaign to its detail layout, if it has one. A candidate that is missing
    any of the ``required_fields`` is also INVALID; by default no field is required.
    """
    layouts = {campaign_id: layout for campaign_id, layout in routes.items() if layout}
    verdict = (
        when(col("duplicate"), DUPLICATE)
        .when(~col("campaign_id").isin(list(routes)), UNKNOWN_CAMPAIGN)
        .when(col("problem").isNotNull(), INVALID)
        .when(col("manual_run"), MANUAL)
        .otherwise(ACCEPTED)
    )
    envelopes = ensure_min_parallelism(items).fillna(ENVELOPE_DEFAULTS)
    if required_fields:
        validated = parse_source_contexts(
            validate_contexts(envelopes, required_fields), layouts, extra_fields
        )
        parsed = validated.withColumn(
            "problem", coalesce("problem", get("errors", 0))
        ).drop("errors", "is_valid")
    else:
        parsed = parse_source_contexts(envelopes, layouts, extra_fields)
    return (
        mark_duplicates(parsed, find_duplicate_keys(items, seen))
        .withColumn("verdict", verdict)
        .drop("duplicate")
    )


def filter_accepted(triaged: DataFrame, campaign_id: str | None = None) -> DataFrame:
    """Keep the items accepted for processing, optionally for a single campaign."""
    accepted = triaged.filter(col("verdict") == ACCEPTED)
    return (
        accepted
        if campaign_id is None
        else accepted.filter(col("campaign_id") == campaign_id)
    )


def rejected(triaged: DataFrame) -> DataFrame:
    """Return the items that were not accepted, each with its verdict and ``reason``."""
    reason = when(col("verdict") == INVALID, col("problem")).otherwise(col("verdict"))
    return triaged.filter(col("verdict") != ACCEPTED).select(
        *QUEUE_METADATA_COLUMNS,
        "run_id",
        "campaign_id",
        "idempotency_key",
        "verdict",
        reason.alias("reason"),
    )
