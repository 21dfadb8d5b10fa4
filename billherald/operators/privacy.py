"""Pseudonymize and mask tables so they can be shared without exposing account or phone numbers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, substring_index

from billherald.functions.messages import extract_idempotency_key
from billherald.functions.secrets import hash_account, hmac_sha256
from billherald.functions.text import last_four, null_to_empty, stripped
from billherald.operators.skew import lookup


def with_ban_hash(df: DataFrame, secret_key: bytes) -> DataFrame:
    """Add the ``ban_hash`` that identifies each row's account in the contact history."""
    return df.withColumn("ban_hash", hash_account("ban", secret_key))


def build_hash_mapping(
    accounts: DataFrame, old_key: bytes, new_key: bytes
) -> DataFrame:
    """Map each distinct BAN's ``ban_hash`` under ``old_key`` to its ``new_hash`` under ``new_key``."""
    bans = accounts.select(stripped(null_to_empty("ban")).alias("ban")).distinct()
    return bans.select(
        hash_account("ban", old_key).alias("ban_hash"),
        hash_account("ban", new_key).alias("new_hash"),
    )


def apply_hash_mapping(df: DataFrame, hash_mapping: DataFrame) -> DataFrame:
    """Replace each ``ban_hash`` found in the :func:`build_hash_mapping` output, and flag those rows as ``rehashed``."""
    updated_cols = {
        "ban_hash": coalesce("new_hash", "ban_hash"),
        "rehashed": col("new_hash").isNotNull(),
    }
    return (
        lookup(df, hash_mapping, ["ban_hash"])
        .withColumns(updated_cols)
        .drop("new_hash")
    )


def mask_identifiers(df: DataFrame, masked_names: Mapping[str, str]) -> DataFrame:
    """Replace each column in ``masked_names`` with its last four characters, under the mapped name."""
    return df.withColumns(
        {masked_name: last_four(name) for name, masked_name in masked_names.items()}
    ).drop(*masked_names)


def pseudonymize_accounts(
    subscriptions: DataFrame, accounts: DataFrame, secret_key: bytes
) -> DataFrame:
    """Return masked lines keyed by account hash. Each account is hashed once, before the join."""
    join_keys = ["acct_id", "bill_sys_geo_id"]
    lines = lookup(
        subscriptions,
        with_ban_hash(accounts.select(*join_keys, "ban"), secret_key),
        join_keys,
        "inner",
    )
    masked_lines = mask_identifiers(
        lines, {"ban": "ban_last4", "phone_number": "phone_last4"}
    )
    return masked_lines.select(
        "line_id", "ban_hash", "ban_last4", "phone_last4", "curr_fan_id"
    )


def scrub_history(history: DataFrame, secret_key: bytes) -> DataFrame:
    """Replace transaction IDs with their hashes, and flag those containing the row's plaintext BAN as ``leaked``."""
    transaction_id = col("transaction_id")
    idempotency_key = extract_idempotency_key(transaction_id)
    exposes_ban = hash_account(
        substring_index(idempotency_key, ":", -1), secret_key
    ) == col("ban_hash")
    return history.withColumns(
        {
            "transaction_hash": hmac_sha256(transaction_id, secret_key),
            "leaked": coalesce(idempotency_key.contains(":") & exposes_ban, lit(False)),
        }
    ).drop("transaction_id")
