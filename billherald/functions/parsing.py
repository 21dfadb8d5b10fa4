"""Strict parsing of string columns. Malformed values become null instead of failing the job."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    lit,
    octet_length,
    regexp_replace,
    struct,
    try_parse_json,
    try_to_timestamp,
    try_variant_get,
    when,
    xxhash64,
)

from billherald.functions.money import MONEY

# Number, date and timestamp formats used in candidate records.
PLAIN_NUMBER_PATTERN = r"\A-?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)\z"
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
ZONED_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS] Z"

# By default, Spark's JSON reader rejects strings longer than 20 million characters.
UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}
# A variant is limited to 128 MB. JSON above this threshold is parsed field by field instead, with the same result.
MAX_BYTES_PARSED_AT_ONCE = 8 << 20

_STRICT_JSON_OPTIONS = {
    **UNLIMITED_STRING_OPTIONS,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_BRACKET_AFTER_QUOTE_PATTERN = r'"(?:\[|\\u005[bB])'
_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"


def parse_as(text: Column, data_type: str) -> Column:
    """Parse a string column as the given Spark type."""
    if data_type == "string":
        return text
    if data_type == MONEY:
        return when(text.rlike(PLAIN_NUMBER_PATTERN), text.try_cast(MONEY))
    if data_type == "date":
        return when(text.rlike(DATE_PATTERN), text.try_cast("date"))
    if data_type == "boolean":
        return when(text.isin("true", "false"), text == "true")
    if data_type == "timestamp":
        return try_to_timestamp(text, lit(ZONED_TIME_FORMAT))
    return text.try_cast(data_type)


def with_column_computed_once(rows: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column for an expensive expression, evaluating it only once per row.

    Predicate pushdown inlines a regular column's expression into filters, which would parse or decrypt each row
    several times. Using ``explode`` prevents this, because filters on a generator's output are not pushed down.
    """
    return rows.withColumn(name, explode(array(expr)))


def with_json(rows: DataFrame, name: str, text: Column | str) -> DataFrame:
    """Parse JSON of any size into a column for :func:`extract_json`; null unless the text is exactly one JSON value.

    For duplicate keys, the last value wins. Spark only supports this via a session config, which this function sets.
    Spark's parser ignores trailing content after the first value. To detect it, the text is wrapped in an array with
    its own hash as a sentinel, which the text cannot contain. It is valid only if the second element is that sentinel.
    """
    for session in (rows.sparkSession, SparkSession.active()):
        session.conf.set(_DUPLICATE_KEYS_SETTING, "true")
    sentinel = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(","), sentinel, lit("]"))
    is_long = octet_length(text) > MAX_BYTES_PARSED_AT_ONCE
    document = struct(
        when(~is_long, try_parse_json(wrapped)).alias("tree"),
        when(is_long, concat(lit('{"value":'), text, lit("}"))).alias("long_text"),
        when(
            is_long, get(from_json(wrapped, "array<string>", _STRICT_JSON_OPTIONS), 1)
        ).alias("after_long_text"),
        sentinel.alias("end_mark"),
    )
    parsed = col(name)
    second_element = coalesce(
        try_variant_get(parsed.tree, "$[1]", "string"), parsed.after_long_text
    )
    return with_column_computed_once(rows, name, document).withColumn(
        name, when(second_element == parsed.end_mark, parsed)
    )


def extract_json(json_col: str, data_type: str, key: str | None = None) -> Column:
    """Extract a parsed document, or its field ``key``, as a string, a struct of strings, or an array of either.

    Keys are case-sensitive and extra keys are ignored. Returns null if the value does not match ``data_type``.
    """
    parsed = col(json_col)
    variant_value = try_variant_get(
        parsed.tree, f"$[0].{key}" if key else "$[0]", data_type
    )
    # Parse each element or field as a separate variant to preserve numeric precision.
    variant_schema = (
        "array<variant>"
        if data_type.startswith("array")
        else re.sub("string(?=[,>])", "variant", data_type)
    )
    value = _parse_long_json(parsed.long_text, variant_schema, key).try_cast(data_type)
    if key and data_type.startswith("array"):
        # With duplicate keys, from_json keeps an earlier array if the last value is not an array. Parsing as a string
        # always returns the last value. Mask any leading '[' in strings first so they aren't mistaken for arrays.
        last_value = _parse_long_json(
            regexp_replace(parsed.long_text, _BRACKET_AFTER_QUOTE_PATTERN, '"?'),
            "string",
            key,
        )
        value = when(last_value.startswith("["), value)
    elif data_type == "string":
        value = coalesce(value, _parse_long_json(parsed.long_text, "string", key))
    return coalesce(variant_value, value)


def _parse_long_json(long_text: Column, data_type: str, key: str | None) -> Column:
    if key:
        return _parse_long_json(long_text, f"struct<{key}: {data_type}>", None)[key]
    return from_json(long_text, f"value {data_type}", _STRICT_JSON_OPTIONS)["value"]
