"""Tests comparing column expressions with their pure Python equivalents."""

import hashlib
import hmac
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, concat, lit

from billherald.functions import messages, money, parsing, secrets, text, times
from billherald.operators.sending import DELIVERED, REJECTED, get_terminal_result
from tests.support import (
    evaluate_expression,
    make_df,
    collect_records,
    session_settings,
)

# Dummy keys for testing.
KEY = b"0123456789abcdef"
OTHER_KEY = b"fedcba9876543210"


@given(st.binary(min_size=1, max_size=100), st.lists(st.text(), min_size=1))
@example(b"k" * 64, ["", "zoë"])
@example(b"k" * 65, ["1001"])
def test_hmac_sha256_matches_stdlib(spark, key, values):
    expected = [
        hmac.new(key, value.encode(), hashlib.sha256).hexdigest() for value in values
    ]
    assert evaluate_expression(
        spark, lambda value: secrets.hmac_sha256(value, key), [*values, None]
    ) == [*expected, None]


def test_account_hash_ignores_surrounding_whitespace(spark):
    padded, unpadded, null, empty = evaluate_expression(
        spark, lambda ban: secrets.hash_account(ban, KEY), ["\t1\xa0 ", "1", None, ""]
    )
    assert padded == unpadded != null == empty


def test_encryption_round_trips_and_detects_wrong_key_or_tampering(spark):
    def encrypt_and_decrypt(value):
        encrypted = secrets.encrypt(value, KEY)
        cases = (
            (encrypted, KEY),
            (encrypted, OTHER_KEY),
            (concat(encrypted, lit(b"x")), KEY),
            (lit(b"short"), KEY),
        )
        return array(*(secrets.try_decrypt(*args) for args in cases))

    assert evaluate_expression(spark, encrypt_and_decrypt, ["zoë", ""]) == [
        ["zoë", None, None, None],
        ["", None, None, None],
    ]


def test_keys_do_not_leak_into_query_plans(spark, capsys):
    value = col("id").cast("string")
    spark.range(1).select(
        secrets.encrypt(value, KEY), secrets.hmac_sha256(value, KEY)
    ).explain(extended=True)
    plans = capsys.readouterr().out.lower()
    hex_keys = (
        bytes(byte ^ mask for byte in KEY).hex()
        for mask in (0, secrets.INNER_MASK, secrets.OUTER_MASK)
    )
    assert "aes" in plans and not any(
        key_text in plans for key_text in (KEY.decode(), *hex_keys)
    )


def test_invalid_keys_are_rejected(spark):
    with pytest.raises(ValueError):
        secrets.encrypt(lit("x"), b"short")
    with pytest.raises(ValueError):
        secrets.hmac_sha256(lit("x"), b"")


def looks_like_email(value):
    address = value.removesuffix("\n")
    local_part, _, domain = address.partition("@")
    return (
        bool(local_part)
        and address.count("@") == 1
        and "." in domain[1:-1]
        and not any(map(str.isspace, address))
    )


@given(st.lists(st.text("aé@.\n \xa0\x1f", max_size=7), min_size=200))
@example(
    [
        "a@b.c",
        "a@b.c\n",
        "a@b.c\n\n",
        "a@.c",
        "a@..c",
        "a@b.",
        "a@b..",
        "@b.c",
        "a@@b.c",
        "a\xa0@b.c",
        "",
    ]
)
def test_is_email_matches_python_reference(spark, values):
    assert evaluate_expression(spark, text.is_email, [*values, None]) == [
        *map(looks_like_email, values),
        False,
    ]


@given(st.lists(st.text(text.WHITESPACE + "a​", max_size=5), min_size=50))
def test_stripped_matches_str_strip(spark, values):
    assert evaluate_expression(spark, text.stripped, values) == [
        value.strip() for value in values
    ]


def test_last_four_masking_and_whole_number_normalization(spark):
    assert evaluate_expression(
        spark, text.last_four, ["2025550101", "12", "1234 ", "", None]
    ) == ["0101", "12", "234 ", "", ""]
    cases = {
        " 0123 ": "123",
        "000": "0",
        "9" * 50: "9" * 50,
        "12.5": None,
        "1\t": None,
        "1\n": None,
        "": None,
    }
    assert evaluate_expression(spark, text.whole_number, list(cases)) == list(
        cases.values()
    )


def test_parse_as_accepts_only_plain_numbers_and_valid_dates(spark):
    amounts = ["-25", "7.5", "1e2", " 5", "+5", "1,5", "5\n", "9" * 20]
    assert evaluate_expression(
        spark, lambda v: parsing.parse_as(v, money.MONEY), amounts
    ) == [-25, Decimal("7.5"), *[None] * 6]
    dates = ["9999-12-31", "2026-02-30", "2026", "2026-01-01T00", ""]
    assert evaluate_expression(spark, lambda v: parsing.parse_as(v, "date"), dates) == [
        date.max,
        *[None] * 4,
    ]


def test_json_parsing_requires_single_complete_value(spark):
    # All inputs after the first three are deliberately malformed.
    inputs = [
        "{}",
        " [1]\n",
        "null",
        "",
        "{} x",
        "{},{}",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a":',
        '"open',
    ]
    parsed = parsing.with_json(
        make_df(spark, "text string", [dict(text=raw) for raw in inputs]),
        "document",
        "text",
    )
    assert {
        row["text"]
        for row in collect_records(parsed.filter("document IS NOT NULL").select("text"))
    } == set(inputs[:3])


def test_date_functions_use_24_hour_utc_days_regardless_of_session_time_zone(spark):
    timestamps = [
        datetime(2026, 3, 1, 2, tzinfo=timezone.utc),
        datetime(1969, 12, 31, 23, 59, 59, 999, timezone.utc),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert evaluate_expression(spark, times.utc_date, timestamps, "timestamp") == [
            ts.date() for ts in timestamps
        ]
        shifted = evaluate_expression(
            spark, lambda ts: times.add_days(ts, 30), timestamps[:1], "timestamp"
        )
    assert shifted == [datetime(2026, 3, 31, 2, tzinfo=timezone.utc)]


def test_sender_and_reports_classify_http_statuses_consistently(spark):
    statuses = [None, *range(700)]
    classes = {
        DELIVERED: messages.SUCCESS,
        REJECTED: messages.PERMANENT,
        None: messages.RETRYABLE,
    }
    assert evaluate_expression(spark, messages.answer_class, statuses, "int") == [
        classes[get_terminal_result(status)] for status in statuses
    ]


def test_median_of_sorted_array(spark):
    arrays = [[], [1.0], [1.0, 2.0], [1.0, 2.0, 9.0]]
    assert evaluate_expression(spark, money.median_of, arrays, "array<double>") == [
        None,
        1,
        1.5,
        2,
    ]
