"""Suppression of work items for accounts that a campaign has recently contacted.

There are two cases. Contacts that are already in the history can be looked up for all items at once. Items
in the same batch can also suppress each other, and since a suppressed item doesn't extend the window, those
have to be processed in queue order.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    desc,
    exists,
    inline,
    lit,
    sort_array,
    struct,
    timestamp_micros,
    try_element_at,
    unix_micros,
    when,
)

from billherald.functions.messages import extract_idempotency_key
from billherald.functions.text import empty_to_null
from billherald.functions.times import EPOCH, add_days, utc_date
from billherald.operators.history import CONTACTED, prune_to_date_range
from billherald.operators.skew import (
    lookup,
    latest_per_key,
    with_running_aggregates,
    top_k,
)
from billherald.session import materialize
from billherald.settings import DEFAULT_WINDOW_DAYS

SUPPRESSION_KEY = ("campaign_id", "ban_hash")
DEFAULT_REASON = "RECENT_CAMPAIGN_CONTACT"

# Initial number of items per account that one task processes in a pass. Each map task may send it this many.
ITEMS_PER_PASS = 100
# Growth factor and upper limit for the pass size, which grows while all of an account's items fail.
TURN_GROWTH, LONGEST_TURN = 10, 1_000_000


def window_days(
    days_by_campaign: Mapping[str, int], default: int | None = DEFAULT_WINDOW_DAYS
) -> Column:
    """Return the suppression window, in days, of each row's campaign."""
    days = lit(default).cast("int")
    for campaign_id, campaign_days in days_by_campaign.items():
        days = when(col("campaign_id") == campaign_id, campaign_days).otherwise(days)
    return days


def suppression_reason(reason_code: Column | str) -> Column:
    """Return the suppressing contact's reason code, or the default if it is null or empty."""
    return coalesce(empty_to_null(reason_code), lit(DEFAULT_REASON))


def filter_contacted(history: DataFrame) -> DataFrame:
    """Keep the history rows that trigger suppression. Suppressed, excluded and failed rows never do."""
    return history.filter(col("status") == CONTACTED)


def filter_contacted_between(
    history: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Return the contacts between two timestamps, inclusive."""
    return filter_contacted(
        prune_to_date_range(history, utc_date(start), utc_date(end))
    ).filter(col("contact_ts").between(start, end))


def recent_contacts(
    history: DataFrame, now: datetime, days: int = DEFAULT_WINDOW_DAYS
) -> DataFrame:
    """Return the contacts in the suppression window ending at ``now``."""
    return filter_contacted_between(
        history, lit(now.astimezone(timezone.utc) - timedelta(days=days)), lit(now)
    )


def latest_contact(contacts: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest contact per campaign and account, breaking ties by the highest ``history_id``."""
    return latest_per_key(
        contacts,
        SUPPRESSION_KEY,
        ("contact_ts", "history_id", "channel_type", "reason_code"),
        **aggregates,
    )


def with_last_contact(
    items: DataFrame, history: DataFrame, lookback_days: Column | int
) -> DataFrame:
    """Add ``last_contact``: the account's latest contact at or before each item's ``enqueued_ts``.

    A range join would pair every item of a hot account with every one of its contacts. This as-of join instead
    unions both into one timeline and forward-fills the latest contact, so the cost grows with their sum. History
    older than every item's lookback window is not read.
    """
    enqueued_micros = unix_micros("enqueued_ts")
    lookback_start = unix_micros(add_days("enqueued_ts", -lit(lookback_days)))
    start, earliest, latest = items.agg(
        F.min(lookback_start), F.min(enqueued_micros), F.max(enqueued_micros)
    ).first()
    bounds = (
        timestamp_micros(lit(micros).cast("bigint")) for micros in (start, latest)
    )
    contacts = filter_contacted_between(history, *bounds).select(
        *SUPPRESSION_KEY,
        col("contact_ts").alias("enqueued_ts"),
        struct("contact_ts", "history_id", "reason_code").alias("last_contact"),
    )
    if earliest == latest:
        # All items of a scheduled run share one timestamp, so no timeline is needed.
        return lookup(
            items,
            contacts.groupBy(*SUPPRESSION_KEY).agg(
                F.max("last_contact").alias("last_contact")
            ),
            SUPPRESSION_KEY,
        )
    item_events = items.select(
        *SUPPRESSION_KEY, "enqueued_ts", lit(True).alias("asked")
    )
    events = contacts.withColumn("asked", lit(False)).unionByName(
        item_events, allowMissingColumns=True
    )
    join_keys = [*SUPPRESSION_KEY, "enqueued_ts"]
    # Keying on ``asked`` sorts contacts first on timestamp ties, and both uses of the timeline share one scan and shuffle.
    timeline = events.groupBy(*join_keys, "asked").agg(
        F.max("last_contact").alias("last_contact")
    )
    forward_filled = with_running_aggregates(
        timeline, SUPPRESSION_KEY, ["enqueued_ts", "asked"], {"last_contact": F.max}
    )
    return lookup(
        items,
        forward_filled.filter("asked AND last_contact IS NOT NULL").drop("asked"),
        join_keys,
    )


def contacted_within(days: Column | int) -> Column:
    """Return whether ``last_contact`` is at most ``days`` days before the item's ``enqueued_ts``. Never null."""
    return coalesce(
        add_days("last_contact.contact_ts", days) >= col("enqueued_ts"), lit(False)
    )


def flag_suppressed(
    items: DataFrame, history: DataFrame, days: Column | int = DEFAULT_WINDOW_DAYS
) -> DataFrame:
    """Add a ``suppressed`` flag, plus ``last_contact_ts`` and ``reason`` for suppressed items."""
    is_suppressed = contacted_within(days)
    suppression_columns = {
        "suppressed": is_suppressed,
        "last_contact_ts": when(is_suppressed, col("last_contact.contact_ts")),
        "reason": when(is_suppressed, suppression_reason("last_contact.reason_code")),
    }
    return (
        with_last_contact(items, history, days)
        .withColumns(suppression_columns)
        .drop("last_contact")
    )


def earliest_window_start(items: DataFrame, days: Column | int) -> datetime | None:
    """Return the earliest start of any item's suppression window, or None if there are no items."""
    (micros,) = items.agg(
        F.min(unix_micros(add_days("enqueued_ts", -lit(days))))
    ).first()
    return None if micros is None else EPOCH + timedelta(microseconds=micros)


def select_contact_events(history: DataFrame) -> DataFrame:
    """Select each contact's suppression key, timestamp and ``made_by``, its source item's idempotency key, if any."""
    return filter_contacted(history).select(
        *SUPPRESSION_KEY,
        extract_idempotency_key(col("transaction_id")).alias("made_by"),
        "contact_ts",
    )


def latest_two_contact_events(contact_events: DataFrame) -> DataFrame:
    """Return each account's latest events from two distinct items. If the latest is an item's own, the other applies."""
    latest_per_item = contact_events.groupBy(*SUPPRESSION_KEY, "made_by").agg(
        F.max("contact_ts").alias("contact_ts")
    )
    return top_k(
        latest_per_item, SUPPRESSION_KEY, [desc("contact_ts"), "made_by"], 2, "recency"
    ).drop("recency")


def flag_already_contacted(
    items: DataFrame, contact_events: DataFrame, days: Column | int
) -> DataFrame:
    """Add ``already_reached``, using :func:`select_contact_events` rows known to predate the items' processing.

    The window has no upper bound here, so a late-arriving item is suppressed by a contact with a later timestamp.
    An item's own contacts are ignored, so a retried item is not suppressed by its other channel.
    """
    grouped_events = latest_two_contact_events(contact_events).groupBy(*SUPPRESSION_KEY)
    latest_events = grouped_events.agg(
        collect_list(struct("made_by", "contact_ts")).alias("latest")
    )

    def suppresses_item(contact: Column) -> Column:
        in_window = add_days(contact.contact_ts, days) >= col("enqueued_ts")
        return in_window & ~contact.made_by.eqNullSafe(col("idempotency_key"))

    already_contacted = coalesce(exists("latest", suppresses_item), lit(False))
    return (
        lookup(items, latest_events, SUPPRESSION_KEY)
        .withColumn("already_reached", already_contacted)
        .drop("latest")
    )


def with_turn(items: DataFrame, days: Column | int) -> DataFrame:
    """Add ``account`` and ``turn``, a struct with the item's queue position, enqueue time and suppression window end.

    Times are epoch microseconds.
    """
    queue_entry = struct(
        "account",
        "message_seq",
        unix_micros("enqueued_ts").alias("queued"),
        unix_micros(add_days("enqueued_ts", days)).alias("until"),
    )
    return items.withColumn(
        "account", concat_ws(":", "ban_hash", "campaign_id")
    ).withColumn("turn", queue_entry)


def process_in_queue_order(
    pending: DataFrame,
    process_pass: Callable[[int, DataFrame], DataFrame],
    items_per_pass: int = ITEMS_PER_PASS,
) -> DataFrame:
    """Process each account's items in queue order, without sending all of a hot account's rows through one task.

    Each pass calls ``process_pass`` with the pass index and the rows of the first ``items_per_pass`` pending items
    of every account. The callback must materialize and return them with ``turn``, ``place`` and ``released``.
    A join then drops every later item that a released item blocks, and the rest stay pending for the next pass.
    Most accounts finish in one pass. A hot account needs one per window in which it is contacted; while it is not,
    the pass size grows, so those passes are logarithmic in its item count. Returns the union of all passes.
    """
    pass_results: list[DataFrame] = []
    while True:
        pass_results.append(
            process_pass(
                len(pass_results),
                top_k(
                    pending,
                    ["account"],
                    ["message_seq"],
                    items_per_pass,
                    "place",
                    ties=True,
                ),
            )
        )
        if pass_results[-1].filter(col("place") == items_per_pass).isEmpty():
            return reduce(DataFrame.unionByName, pass_results)
        progress = (
            pass_results[-1]
            .groupBy("turn.account")
            .agg(
                F.max("turn.message_seq").alias("decided_to"),
                F.max(when(col("released"), col("turn.until"))).alias("blocked_until"),
                F.max("place").alias("last_place"),
            )
        )
        hot_accounts = progress.filter(col("last_place") == items_per_pass)
        # Materialize only the pending rows, so later passes don't reread the rest of the batch or an earlier pass.
        pending = materialize(_filter_pending_rows(pending, hot_accounts), "waiting")
        if not hot_accounts.filter("blocked_until IS NULL").isEmpty():
            items_per_pass = min(items_per_pass * TURN_GROWTH, LONGEST_TURN)


def _filter_pending_rows(df: DataFrame, hot_accounts: DataFrame) -> DataFrame:
    """Keep the hot accounts' unprocessed rows that are not blocked by a released item."""
    is_pending = "message_seq > decided_to AND (blocked_until IS NULL OR turn.queued > blocked_until)"
    return (
        lookup(df, hot_accounts, ["account"], "inner")
        .filter(is_pending)
        .select(*df.columns)
    )


def compute_releases(
    items: DataFrame, items_per_pass: int = ITEMS_PER_PASS
) -> DataFrame:
    """Return the ``turn`` of each released item, assuming that every unblocked item succeeds."""
    decisions = process_in_queue_order(
        items,
        lambda _, pass_items: materialize(release_in_order(pass_items), "releases"),
        items_per_pass,
    )
    return decisions.filter("released")


def release_in_order(pass_items: DataFrame) -> DataFrame:
    """Run one pass of :func:`process_in_queue_order`, marking every unblocked item as released."""

    def append_if_unblocked(releases: Column, entry: Column) -> Column:
        is_blocked = entry.turn.queued <= try_element_at(releases, lit(-1)).turn.until
        return when(is_blocked, releases).otherwise(array_append(releases, entry))

    queues = pass_items.groupBy("account").agg(
        sort_array(collect_list(struct("place", "turn"))).alias("queue")
    )
    empty_releases = array().cast(queues.schema["queue"].dataType.toNullable())
    evaluated_queues = queues.withColumn(
        "places", aggregate("queue", empty_releases, append_if_unblocked).place
    )
    return evaluated_queues.select("places", inline("queue")).selectExpr(
        "turn", "place", "array_contains(places, place) AS released"
    )


def with_blocker(items: DataFrame, releases: DataFrame) -> DataFrame:
    """Add ``blocked_by``: the ``message_seq`` of the account's previous release, if it blocks the item.

    Both inputs must have a ``turn`` column. An account's releases are more than one suppression window apart, so
    the collected array is bounded by the number of windows that fit in the date range.
    """
    releases_by_account = releases.groupBy("turn.account").agg(
        collect_set(struct("turn.message_seq", "turn.until")).alias("releases")
    )
    previous_release = array_max(
        F.filter("releases", lambda release: release.message_seq < col("message_seq"))
    )
    return (
        lookup(items, releases_by_account, ["account"])
        .withColumn(
            "blocked_by",
            when(
                col("turn.queued") <= previous_release.until,
                previous_release.message_seq,
            ),
        )
        .drop("releases")
    )
