"""Entity resolution: link accounts that belong to the same customer through shared contact addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    length,
    lit,
    lower,
    min_by,
    struct,
    trim,
    trunc,
    when,
)

from billherald.functions.messages import EMAIL, SMS
from billherald.functions.text import digits_only, empty_to_null
from billherald.functions.times import utc_date
from billherald.operators.contacts import wireless_contacts
from billherald.operators.skew import lookup
from billherald.session import materialize

PHONE_DIGITS = 10
# An address shared by more accounts than this is treated as a placeholder, not a real customer contact.
MAX_ACCOUNTS_PER_CONTACT = 50


def normalize_email(address: Column | str) -> Column:
    """Trim and lowercase an email address."""
    return lower(trim(address))


def hold_shared_addresses(messages: DataFrame) -> DataFrame:
    """Flag all but the earliest message per campaign, channel, address and week as ``held``."""
    contact = when(col("moc") == EMAIL, normalize_email("address")).otherwise(
        digits_only("address")
    )
    keyed_messages = messages.withColumns(
        {"contact": contact, "week_start": trunc(utc_date("enqueued_ts"), "week")}
    )
    dedup_keys = ["contact", "campaign_id", "moc", "week_start"]
    earliest_id = min_by("transaction_id", struct("enqueued_ts", "message_seq"))
    groups = (
        keyed_messages.filter("contact != ''")
        .groupBy(*dedup_keys)
        .agg(earliest_id.alias("kept"), count("*").alias("size"))
    )
    kept_id = coalesce("kept", "transaction_id")
    return (
        lookup(keyed_messages, groups.filter("size > 1"), dedup_keys)
        .withColumns(
            {"held": kept_id != col("transaction_id"), "kept_transaction_id": kept_id}
        )
        .drop("kept", "size")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node (``high``) to the minimum node of its component (``low``), omitting the minimum itself.

    Every row of ``edges`` must have ``high`` greater than ``low``. Uses the large-star/small-star algorithm from
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows, and the
    number of iterations is logarithmic in the path length. Each iteration is materialized to shared storage.
    """
    while True:
        edges = materialize(_small_star(_large_star(edges)), "links")
        endpoints = edges.selectExpr("stack(2, high, 1, low, 0) AS (node, is_high)")
        node_degrees = endpoints.groupBy("node").agg(
            count("*").alias("degree"), F.max("is_high").alias("is_high")
        )
        # Converged once every node except its component's minimum has exactly one edge.
        if node_degrees.filter("is_high = 1 AND degree > 1").isEmpty():
            return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup(edges, min_neighbours, ["low"]).select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    edges_with_min = lookup(edges, _min_neighbours(edges), ["high"], "inner")
    return edges_with_min.selectExpr(
        "IF(low = least, high, low) AS high", "least AS low"
    ).distinct()


def find_linked_accounts(
    profiles: DataFrame, max_accounts_per_contact: int = MAX_ACCOUNTS_PER_CONTACT
) -> DataFrame:
    """Group accounts by shared emails and phones, and return each with its group's minimum BAN and size."""
    valid_profiles = (
        wireless_contacts(profiles).withColumn("ban", trim("ban")).filter("ban != ''")
    )
    phone = digits_only("phone")
    addresses = create_map(
        lit(EMAIL),
        empty_to_null(normalize_email("email")),
        lit(SMS),
        when(length(phone) == PHONE_DIGITS, phone),
    )
    contacts = (
        valid_profiles.select("ban", explode(addresses).alias("moc", "contact"))
        .dropna()
        .distinct()
    )
    contact_stats = contacts.groupBy("moc", "contact").agg(
        F.min("ban").alias("low"), count("*").alias("accounts")
    )
    # Linking each account to the contact's minimum BAN yields the same components as linking every pair.
    shared_contacts = contact_stats.filter(
        col("accounts").between(2, max_accounts_per_contact)
    )
    edges = (
        lookup(contacts, shared_contacts, ["moc", "contact"], "inner")
        .filter("ban > low")
        .selectExpr("ban AS high", "low")
    )
    components = connected_components(materialize(edges, "links")).toDF(
        "ban", "group_ban"
    )
    group_sizes = components.groupBy("group_ban").agg(
        (count("*") + 1).alias("group_size")
    )
    accounts = valid_profiles.select("ban").distinct().join(components, "ban", "left")
    account_groups = accounts.withColumn("group_ban", coalesce("group_ban", "ban"))
    return (
        lookup(account_groups, group_sizes, ["group_ban"])
        .select("ban", "group_ban", "group_size")
        .fillna({"group_size": 1})
    )
