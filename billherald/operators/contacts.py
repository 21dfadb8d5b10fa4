"""Resolve each account's contact addresses from its contact profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, trim

from billherald.functions.text import empty_to_null, null_to_empty
from billherald.operators.skew import lookup

# Maps profile columns to candidate field names.
CANDIDATE_NAMES = {
    "email": "cg_email",
    "first_name": "cg_first_nm",
    "phone": "cg_phone_nbr",
    "profile_login": "cg_profile_slid",
    "responder_ind": "cg_fn_ind",
}


def wireless_contacts(profiles: DataFrame) -> DataFrame:
    """Select the contact columns from wireless account profiles."""
    return profiles.filter(col("account_type") == "WIRELESS").select(
        "ban", *CANDIDATE_NAMES
    )


def collapse_contacts(profiles: DataFrame, by_spelling: bool = False) -> DataFrame:
    """Aggregate contacts to one row per trimmed BAN (raw BAN if ``by_spelling``), with a ``profile_count``.

    The maximum of each field is taken independently, so a name and an address may belong to different people.
    """
    ban = col("ban") if by_spelling else trim("ban").alias("ban")
    max_exprs = (F.max(source).alias(name) for source, name in CANDIDATE_NAMES.items())
    return (
        wireless_contacts(profiles)
        .groupBy(ban)
        .agg(count("*").alias("profile_count"), *max_exprs)
    )


def attach_contacts(df: DataFrame, contacts: DataFrame) -> DataFrame:
    """Left-join the aggregated contacts on the trimmed BAN."""
    join_key = trim("ban")
    contact_lookup = contacts.withColumn("trimmed_ban", join_key).drop("ban")
    return lookup(
        df.withColumn("trimmed_ban", join_key), contact_lookup, ["trimmed_ban"]
    ).drop("trimmed_ban")


def resolve_contacts(df: DataFrame, record: Column | None = None) -> DataFrame:
    """Add ``email``, ``phone``, ``first_name`` and ``online_registered`` from the contact fields.

    Fields are read from the ``record`` struct if given, otherwise from top-level columns. An online login
    overrides the email and is used verbatim. Empty addresses become null.
    """
    get_field = col if record is None else record.getField
    login = empty_to_null(get_field("cg_profile_slid"))
    return df.withColumns(
        {
            "email": coalesce(login, empty_to_null(get_field("cg_email"))),
            "phone": empty_to_null(get_field("cg_phone_nbr")),
            "first_name": null_to_empty(get_field("cg_first_nm")),
            "online_registered": login.isNotNull(),
        }
    )


def build_contact_lookup(profiles: DataFrame) -> DataFrame:
    """Build a lookup table with one resolved email, phone and first name per trimmed, non-empty BAN."""
    return resolve_contacts(collapse_contacts(profiles).filter("ban != ''")).selectExpr(
        "ban",
        "profile_count",
        "email",
        "phone",
        "first_name",
        "online_registered",
        "cg_fn_ind AS responder_ind",
    )
