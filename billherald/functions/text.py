"""String normalization, validation and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    substring,
    trim,
    upper,
)

# All Unicode whitespace characters; the highest is the ideographic space (U+3000).
WHITESPACE = "".join(
    character for character in map(chr, range(0x3001)) if character.isspace()
)

# Email format: exactly one '@', a dot inside the domain, and no whitespace except an optional trailing newline.
EMAIL_PATTERN = (
    r"(?U)\A[^@\s\x1c-\x1f]++@[^@\s\x1c-\x1f][^@.\s\x1c-\x1f]*+\.[^@\s\x1c-\x1f]++\n?\z"
)


def normalize_code(text: Column | str) -> Column:
    """Trim spaces and uppercase a code or promotion id for comparison."""
    return upper(trim(text))


def stripped(text: Column | str) -> Column:
    """Strip all leading and trailing whitespace, including tabs and non-breaking spaces."""
    return btrim(text, lit(WHITESPACE))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return nullif(text, lit(""))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def last_four(text: Column | str) -> Column:
    """Return the last four characters of an account or phone number, which are safe to show in a message."""
    return substring(null_to_empty(text), -4, 4)


def digits_only(text: Column | str) -> Column:
    """Remove all non-digit characters, such as phone number punctuation."""
    return regexp_replace(text, "[^0-9]+", "")


def whole_number(text: Column | str) -> Column:
    """Strip surrounding spaces and leading zeros from a digit string of any length; return null for other input."""
    return empty_to_null(regexp_extract(text, r"\A *+0*([1-9][0-9]*+|0) *+\z", 1))


def is_email(text: Column | str) -> Column:
    """Check whether text matches the email address format. Never returns null."""
    return null_to_empty(text).rlike(EMAIL_PATTERN)
