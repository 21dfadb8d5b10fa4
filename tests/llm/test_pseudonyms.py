"""Test that pseudonymization is reversible and preserves formats and linkability. All keys and PII are synthetic."""

import ipaddress
import random
import re
import unicodedata
from datetime import date, datetime, timedelta
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from billherald.llm.feistel import Feistel
from billherald.llm.pseudonyms import pseudonymize, replace_personal_data, rewrite
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_documents_equal,
    make_documents_df,
    generate_words,
)

KEY = b"made-up key"
FORWARDS = Feistel(KEY)
BACKWARDS = Feistel(KEY, backwards=True)
KINDS = {
    "Ada.Lovelace+1815@mail.example.com": "email",
    "4111111111111111": "card",
    "3782 822463 10005": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "078-05-1120": "ssn",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+1 (017) 555-0143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ip",
    "1985-12-10": "date",
    "10.12.1985": "date",
    "25/12/1985": "date",
    "Dec 25, 1985": "date",
}


def pseudonymize_text(text, cipher=FORWARDS):
    return rewrite(text, cipher)[0]


def shape(text):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "9", text)))


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_feistel_network_is_invertible_permutation(size):
    permuted = [FORWARDS.permute(number, size, "any") for number in range(size)]
    assert (
        sorted(permuted)
        == [BACKWARDS.permute(value, size, "any") for value in permuted]
        == list(range(size))
    )


@pytest.mark.parametrize("value", KINDS)
def test_pseudonym_is_different_valid_value_with_same_format(value):
    text = f"née (see {value})."
    pseudonymized, spans = rewrite(text, FORWARDS)
    assert (
        spans == [(KINDS[value], 9, 9 + len(value))]
        and pseudonymized != text
        and shape(pseudonymized) == shape(text)
    )
    assert rewrite(pseudonymized, BACKWARDS) == (text, spans)
    assert pseudonymize_text(text, Feistel(b"another made-up key")) != pseudonymized


def test_card_pseudonym_passes_luhn_check():
    digits = [int(digit) for digit in pseudonymize_text("4111111111111111")]
    assert (
        sum(digits[1::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[::2])
    ) % 10 == 0


def test_pseudonyms_are_consistent_across_formats():
    for left, right in [
        ("4111111111111111", "4111-1111-1111-1111"),
        ("+12025550143", "(202) 555-0143"),
    ]:
        assert re.sub(r"\D", "", pseudonymize_text(left)).endswith(
            re.sub(r"\D", "", pseudonymize_text(right))
        )
    assert (
        pseudonymize_text("ADA@EXAMPLE.COM")
        == pseudonymize_text("ada@example.com").upper()
    )
    date_formats = ("%Y-%m-%dT08:00", "%m/%d/%Y", "%d.%m.%Y", "%B %d, %Y", "%d %B %Y")
    for day in (
        date(1900, 1, 1) + timedelta(offset) for offset in range(0, 73_000, 997)
    ):
        (pseudonym,) = {
            datetime.strptime(pseudonymize_text(day.strftime(fmt)), fmt).date()
            for fmt in date_formats
        }
        assert pseudonymize_text(str(pseudonym), BACKWARDS) == str(day)


@pytest.mark.parametrize(
    "address",
    [
        "Иван.Петров@почта.ru",
        "иван@почта.рф",
        "张伟@example.com",
        "Zoë@example.com",
        "Zoe\u0308@example.com",
        "प्रिया.शर्मा@उदाहरण.भारत",
        "สมศักดิ์@example.com",
    ],
)
def test_email_pseudonym_preserves_unicode_script(address):
    def get_scripts_and_case(text):
        return [
            (unicodedata.name(character).split()[0], character.isupper())
            for character in text
        ]

    pseudonym = pseudonymize_text(address)
    assert address.split("@")[0] not in pseudonym and get_scripts_and_case(
        pseudonym
    ) == get_scripts_and_case(address)
    assert (
        pseudonymize_text(pseudonym, BACKWARDS) == address
        and pseudonymize_text(address.lower()) == pseudonym.lower()
    )


@settings(max_examples=300)
@given(
    st.text(
        st.characters(categories=["L", "M", "N"]) | st.sampled_from("ßİıſǅKςΣ"),
        min_size=1,
        max_size=64,
    )
)
def test_email_local_part_round_trip(local_part):
    assert (
        pseudonymize_text(pseudonymize_text(f"{local_part}@example.com"), BACKWARDS)
        == f"{local_part}@example.com"
    )


def test_combining_mark_does_not_split_or_start_local_part():
    assert "rene" not in pseudonymize_text("rene\u0301e.martin@example.com")
    assert pseudonymize_text(
        "\u2709\ufe0fada@example.com"
    ) == "\u2709\ufe0f" + pseudonymize_text("ada@example.com")


def test_single_digit_ip_addresses_are_permuted_among_themselves():
    addresses = [".".join(octets) for octets in product("0123456789", repeat=4)]
    pseudonyms = pseudonymize_text(" and ".join(addresses)).split(" and ")
    assert (
        sorted(pseudonyms) == addresses
        and sum(map(str.__eq__, pseudonyms, addresses)) < 10
    )


def test_date_pseudonyms_are_unique_and_consistent_across_formats():
    days = [date(1983, 1, 1) + timedelta(offset) for offset in range(3_000)]
    pseudonyms = [date.fromisoformat(pseudonymize_text(str(day))) for day in days]
    assert len(set(pseudonyms)) == len(days)
    for day, pseudonym in zip(days, pseudonyms):
        fmt = "%d/%m/%Y" if day.day > 12 else "%m/%d/%Y"
        assert pseudonymize_text(day.strftime(fmt)) == pseudonym.strftime(fmt)


def test_phone_pseudonym_ignores_trailing_digits_and_ipv6_pseudonym_ignores_notation():
    assert (
        pseudonymize_text("+44 20 7946 0958 12 people")
        == f"{pseudonymize_text('+44 20 7946 0958')} 12 people"
    )
    assert pseudonymize_text("+33 1 99 00 12 34 56 people").startswith(
        pseudonymize_text("+33 1 99 00 12 34")
    )
    variants = (
        "2001:db8::17",
        "2001:DB8:0:0:0:0:0:17",
        "2001:0db8:0000:0000:0000:0000:0000:0017",
    )
    (pseudonym,) = {
        ipaddress.ip_address(pseudonymize_text(variant)) for variant in variants
    }
    assert (
        ipaddress.ip_address(pseudonymize_text(str(pseudonym), BACKWARDS))
        == ipaddress.ip_address(variants[0])
        != pseudonym
    )


def test_values_that_fail_validation_are_unchanged():
    text = "4111111111111112 DE00370400440532013000 666-12-3456 256.1.1.1 1.2.3.4.5 2023-02-30 v2.0 in 1985 a@b"
    text += " 100 200 3000 2023:10:05 std::vector"
    assert rewrite(text, FORWARDS) == (text, [])


def test_separates_adjacent_values_and_avoids_catastrophic_backtracking():
    assert [
        kind
        for kind, _, _ in rewrite("+1 (202) 555-0143 4111111111111111", FORWARDS)[1]
    ] == ["phone", "card"]
    assert all(
        rewrite(fragment * 50_000, FORWARDS)[1] == []
        for fragment in ("1", "1.", "a.", "a@", "1-")
    )


def luhn_holds(number):
    return (
        sum(
            sum(map(int, str(int(digit) * (1 + index % 2))))
            for index, digit in enumerate(number[::-1])
        )
        % 10
        == 0
    )


def iban_holds(iban):
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def parse_canonical_value(kind, value):
    """Return the canonical form of a value without using the code under test. Raise if the value is invalid."""
    if kind == "date":
        return datetime.strptime(value, "%Y-%m-%d" if "-" in value else "%d.%m.%Y")
    normalized = value.lower() if kind == "email" else re.sub(r"\W", "", value)
    assert {"card": luhn_holds, "iban": iban_holds}.get(kind, bool)(normalized)
    return normalized[-10:] if kind == "phone" else normalized


def generate_pii_variants(rng):
    """Generate (kind, value) pairs with each value in two formats. Check digits are found by brute force."""
    digits = f"{rng.randrange(10**14):014d}"
    phone = f"{rng.randrange(200, 1000)}55501{rng.randrange(100):02d}"
    card = next(
        filter(luhn_holds, (f"4{digits}{check_digit}" for check_digit in range(10)))
    )
    iban = next(
        filter(
            iban_holds,
            (f"DE{check_digits:02d}0000{digits}" for check_digits in range(2, 99)),
        )
    )
    day = date(1950, 1, 1) + timedelta(rng.randrange(20_000))
    email = f"user{digits[:5]}@example.org"
    return [
        *product(["card"], [card, "-".join(re.findall("....", card))]),
        *product(["iban"], [iban, " ".join(re.findall(".{1,4}", iban))]),
        *product(["phone"], [f"+1{phone}", f"({phone[:3]}) {phone[3:6]}-{phone[6:]}"]),
        *product(["date"], [str(day), day.strftime("%d.%m.%Y")]),
        *product(["email"], [email, email.upper()]),
    ]


def test_detects_all_injected_pii_and_maps_values_one_to_one(spark):
    rng = random.Random(2)
    variants = [variant for _ in range(8) for variant in generate_pii_variants(rng)]
    pii_by_doc = {doc_id: rng.choices(variants, k=doc_id % 7) for doc_id in range(80)}

    def build_text(doc_id, values):
        return " ".join(
            f"{word} {value};" for word, value in zip(generate_words(doc_id, 7), values)
        )

    rows = [
        (doc_id, build_text(doc_id, [value for _, value in doc_pii]))
        for doc_id, doc_pii in pii_by_doc.items()
    ]
    replacements = []
    for row in pseudonymize(make_documents_df(spark, rows), KEY).collect():
        doc_pii, pseudonyms = pii_by_doc[row.doc_id], [
            row.text[span.start : span.end] for span in row.spans
        ]
        assert [span.kind for span in row.spans] == [kind for kind, _ in doc_pii]
        assert row.text == build_text(row.doc_id, pseudonyms)
        replacements += [
            (parse_canonical_value(kind, value), parse_canonical_value(kind, pseudonym))
            for (kind, value), pseudonym in zip(doc_pii, pseudonyms)
        ]
    assert len(replacements) == sum(map(len, pii_by_doc.values())) and all(
        old != new for old, new in replacements
    )
    assert all(
        (left[0] == right[0]) == (left[1] == right[1])
        for left, right in combinations(replacements, 2)
    )


def test_pseudonymization_preserves_rows_and_columns(spark):
    pii_rows = [(1, "😀 " + " and ".join(KINDS)), (None, "ada@example.com")]
    documents_df = make_documents_df(spark, pii_rows + EDGE_CASE_ROWS)
    rows = pseudonymize(documents_df, KEY).collect()
    (first_doc,) = (row for row in rows if row.doc_id == 1)
    assert [first_doc.text[span.start : span.end] for span in first_doc.spans] == [
        pseudonymize_text(value) for value in KINDS
    ]
    assert sum(not row.spans for row in rows) == len(EDGE_CASE_ROWS)

    pseudonymized_df = replace_personal_data(documents_df, KEY)
    assert_documents_equal(
        spark,
        pseudonymized_df,
        [(doc_id, pseudonymize_text(text)) for doc_id, text in pii_rows]
        + EDGE_CASE_ROWS,
    )
    assert_documents_equal(
        spark,
        replace_personal_data(pseudonymized_df, KEY, restore=True),
        pii_rows + EDGE_CASE_ROWS,
    )


def test_handles_empty_input_and_rejects_empty_key(spark):
    assert pseudonymize(make_documents_df(spark, []), KEY).collect() == []
    with pytest.raises(ValueError, match="key"):
        pseudonymize(make_documents_df(spark, []), b"")
