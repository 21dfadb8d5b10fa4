"""Parse candidates from any source into the summary used to build messages.

A summary is a bounded-size struct: the candidate's scalar fields, the count and sum of all its details, and
the few details a message displays. It is built before any shuffle, so large candidates are never shuffled.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    col,
    create_map,
    exists,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from billherald.functions.money import MONEY
from billherald.functions.parsing import extract_json, parse_as, with_json
from billherald.functions.text import null_to_empty
from billherald.sources.schemas import CandidateLayout, to_ddl, string_record_type

MAX_DISPLAYED_DETAILS = 3

DISPLAYED_DETAIL_FIELDS = {
    "phone_number": "string",
    "credit_amount": MONEY,
    "credit_type": "string",
    "credit_name": "string",
    "posting_date": "string",
}

# Scalar summary fields, each read from the candidate field of the same name.
SUMMARY_SCALAR_FIELDS = {
    "ban": "string",
    "acct_id": "string",
    "curr_fan_id": "string",
    "platform_handler": "string",
    "bill_close_day": "bigint",
    "cg_email": "string",
    "cg_first_nm": "string",
    "cg_phone_nbr": "string",
    "cg_profile_slid": "string",
    "current_bill_cycle_date": "date",
    "current_total_balance_due": MONEY,
    "current_promo_count": MONEY,
    "completed_promo_count": MONEY,
}

SUMMARY_FIELDS = {
    **SUMMARY_SCALAR_FIELDS,
    "detail_count": "bigint",
    "detail_total": MONEY,
    "first_details": f"array<struct<{to_ddl(DISPLAYED_DETAIL_FIELDS)}>>",
    "extras": "map<string,string>",
}

NOT_A_RECORD = "NOT_A_RECORD"
BAD_DETAILS = "BAD_DETAILS"
BAD_DATE = "BAD_DATE"
BAD_NUMBER = "BAD_NUMBER"


def build_candidate_summary(
    values: Mapping[str, Column], extra_fields: Sequence[str] = ()
) -> Column:
    """Build the summary struct, with nulls for missing values. ``extra_fields`` go into ``extras`` as strings."""
    extras = [
        part
        for name in extra_fields
        for part in (lit(name), values[name].cast("string"))
    ]
    columns = {**values, "extras": create_map(*extras)}
    default = lit(None)
    return struct(
        *(
            columns.get(name, default).cast(dtype).alias(name)
            for name, dtype in SUMMARY_FIELDS.items()
        )
    )


def first_details(details: Column) -> Column:
    """Return the details a message displays: the first three in array order, not the largest."""
    return F.slice(details, 1, MAX_DISPLAYED_DETAILS)


def extract_detail_entries(
    document: str,
    key: str | None = None,
    fields: Iterable[str] = DISPLAYED_DETAIL_FIELDS,
) -> Column:
    """Extract the details array from a parsed JSON document, with every value as a string.

    Missing, null or empty-string details yield an empty array. Any other non-array value yields null, as
    does an entry that is not an object.
    """
    empty_if_missing = when(
        null_to_empty(extract_json(document, "string", key)) == "", array()
    )
    return coalesce(
        extract_json(document, f"array<{string_record_type(fields)}>", key),
        empty_if_missing,
    )


def cast_details(entries: Column, fields: Mapping[str, str]) -> Column:
    """Cast the output of :func:`extract_detail_entries` to an array of typed structs."""
    return transform(
        entries,
        lambda entry: struct(
            *(
                parse_as(entry[name.upper()], dtype).alias(name)
                for name, dtype in fields.items()
            )
        ),
    )


def summarize_records(
    df: DataFrame, details: Column, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Add the ``candidate`` summary and ``problem``, a validation error code that is null for valid candidates.

    ``df`` must have ``record``, a struct of string fields. ``details`` comes from :func:`extract_detail_entries`.
    """
    record_fields = tuple(df.schema["record"].dataType.names)
    values, error_code, candidate = _summary_columns(record_fields, tuple(extra_fields))
    parsed = df.withColumn("entries", details).withColumn("values", values)
    return parsed.withColumns({"problem": error_code, "candidate": candidate}).drop(
        "entries", "values"
    )


@cache
def _summary_columns(
    record_fields: tuple[str, ...], extra_fields: tuple[str, ...]
) -> tuple[Column, Column, Column]:
    """Build the typed ``values``, error code and summary expressions. Cached because every batch reuses them."""
    record = col("record")
    entries = col("entries")
    values = col("values")
    raw = {name.lower(): record[name] for name in record_fields}
    dtypes = {
        name: dtype
        for name, dtype in SUMMARY_SCALAR_FIELDS.items()
        if name in raw and dtype != "string"
    }

    def add_amount(acc: Column, raw_amount: Column) -> Column:
        return when(
            raw_amount != "", (acc + parse_as(raw_amount, MONEY)).try_cast(MONEY)
        ).otherwise(acc)

    def has_parse_error(dtype: str) -> Column:
        failures = (
            (raw[name] != "") & values[name].isNull()
            for name in dtypes
            if dtypes[name] == dtype
        )
        return reduce(operator.or_, failures, lit(False))

    parsed_values = struct(
        *(parse_as(raw[name], dtype).alias(name) for name, dtype in dtypes.items()),
        aggregate(entries.CREDIT_AMOUNT, lit(0).cast(MONEY), add_amount).alias(
            "detail_total"
        ),
    )
    error_code = (
        when(record.isNull(), NOT_A_RECORD)
        .when(entries.isNull() | exists(entries, isnull), BAD_DETAILS)
        .when(has_parse_error("date"), BAD_DATE)
        .when(has_parse_error(MONEY) | values.detail_total.isNull(), BAD_NUMBER)
    )
    summary_values = {
        **raw,
        **{name: values[name] for name in dtypes},
        "detail_count": array_size(entries),
        "detail_total": values.detail_total,
        "first_details": cast_details(first_details(entries), DISPLAYED_DETAIL_FIELDS),
    }
    return (
        parsed_values,
        error_code,
        build_candidate_summary(summary_values, extra_fields),
    )


def parse_source_contexts(
    items: DataFrame,
    layouts: Mapping[str, CandidateLayout],
    extra_fields: Sequence[str] = (),
) -> DataFrame:
    """Replace each work item's ``source_context`` with ``candidate`` and ``problem`` columns.

    ``layouts`` maps each campaign id to the layout that defines its details field. The JSON is parsed only once.
    """
    details = array().cast(f"array<{string_record_type(DISPLAYED_DETAIL_FIELDS)}>")
    for campaign_id, layout in layouts.items():
        entries = extract_detail_entries("document", layout.details_field.upper())
        details = when(col("campaign_id") == campaign_id, entries).otherwise(details)
    record = extract_json(
        "document", string_record_type([*SUMMARY_SCALAR_FIELDS, *extra_fields])
    )
    parsed = with_json(items, "document", "source_context").withColumn("record", record)
    return summarize_records(parsed, details, extra_fields).drop(
        "source_context", "document", "record"
    )
