"""Validation of candidates and contact addresses. Validators add columns and never drop rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    count_if,
    lit,
    nvl2,
    posexplode_outer,
    size,
    sort_array,
    struct,
    when,
)

from billherald.functions.parsing import extract_json, with_json
from billherald.functions.text import is_email, empty_to_null, null_to_empty, stripped
from billherald.sources.schemas import to_ddl

REQUIRED_FIELDS = (
    "BAN",
    "ACCT_ID",
    "BILL_CLOSE_DAY",
    "CG_FIRST_NM",
    "CG_EMAIL",
    "CG_FN_IND",
)
MISSING_FIELD_ERROR = "Missing required field: {}"


def _with_errors(df: DataFrame, required_columns: Mapping[str, Column]) -> DataFrame:
    missing_field_errors = (
        when(
            stripped(null_to_empty(column.cast("string"))) == "",
            MISSING_FIELD_ERROR.format(name),
        )
        for name, column in required_columns.items()
    )
    validated = df.withColumn(
        "errors", array_compact(array(*missing_field_errors).cast("array<string>"))
    )
    return validated.withColumn("is_valid", size("errors") == 0)


def validate_required(df: DataFrame, required_fields: Sequence[str]) -> DataFrame:
    """Add ``is_valid`` and ``errors``, which lists each required column that is missing, null or blank."""
    return _with_errors(
        df,
        {
            name: col(name) if name in df.columns else lit(None)
            for name in required_fields
        },
    )


def validate_contexts(
    items: DataFrame, required_fields: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Apply the :func:`validate_required` checks to the top-level fields of each work item's ``source_context``."""
    fields = extract_json(
        "document", f"struct<{to_ddl(dict.fromkeys(required_fields, 'string'))}>"
    )
    parsed = with_json(items, "document", "source_context").withColumn("fields", fields)
    return _with_errors(
        parsed, {name: col("fields")[name] for name in required_fields}
    ).drop("document", "fields")


def validate_emails(profiles: DataFrame) -> DataFrame:
    """Validate each profile's email, login and recipient address (the login if present, otherwise the email)."""
    validated = profiles.withColumns(
        {"email_valid": is_email("email"), "login_valid": is_email("profile_login")}
    )
    return validated.withColumn(
        "recipient_valid",
        nvl2(empty_to_null("profile_login"), "login_valid", "email_valid"),
    )


def validation_summary(
    validated: DataFrame,
    keys: Sequence[str] = ("run_id", "campaign_id"),
    top_n: int = 3,
) -> DataFrame:
    """Return valid and invalid counts per key, with the ``top_n`` most frequent distinct error messages."""
    errors = validated.select(*keys, posexplode_outer("errors").alias("place", "error"))
    error_counts = errors.groupBy(*keys, "error").agg(
        count("*").alias("items"), count_if(col("place") == 0).alias("items_led")
    )
    is_valid = col("error").isNull()
    errors_by_frequency = sort_array(
        collect_list(when(~is_valid, struct(-col("items"), "error")))
    )
    return error_counts.groupBy(*keys).agg(
        F.sum(when(is_valid, col("items")).otherwise(0)).alias("valid_count"),
        F.sum("items_led").alias("invalid_count"),
        F.slice(errors_by_frequency, 1, top_n).error.alias("top_errors"),
    )
