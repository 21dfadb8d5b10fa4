"""Work item and message ids, and classification of notification service responses."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    left,
    length,
    lit,
    sha2,
    substring_index,
    when,
)

from billherald.functions.text import empty_to_null

# Notification channels (methods of contact), in send order.
EMAIL, SMS = "email", "sms"
CHANNELS = (EMAIL, SMS)

SUCCESS = "SUCCESS"
PERMANENT = "PERMANENT"
RETRYABLE = "RETRYABLE"


def idempotency_key(
    run_id: Column, campaign_id: Column, ban: Column, account_id: Column
) -> Column:
    """Build a ``run:campaign:ban`` key, falling back to the account id if the BAN is null or empty."""
    return concat_ws(
        ":", run_id, campaign_id, coalesce(empty_to_null(ban), account_id, lit(""))
    )


def transaction_id(key: Column | str, channel: Column | str) -> Column:
    """Build a message's transaction id from its idempotency key and channel."""
    return concat(key, lit("-"), channel)


def derive_id(*parts: Column | str) -> Column:
    """Hash stable columns into a deterministic id, so that task retries produce the same rows."""
    return sha2(concat_ws("|", *parts), 256)


def extract_run_id(txn_id: Column | str) -> Column:
    """Extract the run id from a transaction id, or return the whole id if it has no ':'."""
    return substring_index(txn_id, ":", 1)


def extract_channel(txn_id: Column | str) -> Column:
    """Extract the channel from a transaction id, or return the whole id if it has no '-'."""
    return substring_index(txn_id, "-", -1)


def extract_idempotency_key(txn_id: Column) -> Column:
    """Extract the idempotency key from a transaction id, or return null if it has no channel suffix."""
    has_channel_suffix = txn_id.endswith(f"-{EMAIL}") | txn_id.endswith(f"-{SMS}")
    key_length = length(txn_id) - length(extract_channel(txn_id)) - 1
    return when(has_channel_suffix, left(txn_id, key_length))


def answer_class(http_status: Column) -> Column:
    """Classify an HTTP status as success (below 300), permanent (4xx except 429) or retryable (all others and null)."""
    is_permanent_failure = http_status.between(400, 499) & (http_status != 429)
    return (
        when(http_status < 300, SUCCESS)
        .when(is_permanent_failure, PERMANENT)
        .otherwise(RETRYABLE)
    )
