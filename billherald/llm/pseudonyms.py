"""Format-preserving pseudonymization of personally identifiable information (PII).

Candidates are matched by regex and validated with a checksum, range or calendar check. A keyed permutation then maps
each one to another value that passes the same validation. Equal values get the same pseudonym across documents
regardless of punctuation, distinct values never collide, and no mapping table has to be built or shuffled.
"""

from __future__ import annotations

import ipaddress
import re
import sys
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Mapping
from datetime import date
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8

from billherald.llm.batches import as_numpy, limit_batch_size, map_column
from billherald.llm.feistel import Feistel

FIRST_DATE = date(1900, 1, 1)
LAST_DATE = date(2099, 12, 31)

_MONTH_NAMES = "January February March April May June July August September October November December".split()
_MONTH_NUMBERS = {
    spelling: number
    for number, name in enumerate(_MONTH_NAMES, start=1)
    for spelling in (name, name[:3])
}
_MONTH_PATTERN = f"(?P<m>{'|'.join(_MONTH_NUMBERS)})"
# Formats are tried in order, and the first one that yields a valid date is used.
_DATE_PATTERNS = (
    r"(?P<y>\d{4})[-/](?P<m>\d\d)[-/](?P<d>\d\d)",
    r"(?P<m>\d\d?)/(?P<d>\d\d?)/(?P<y>\d{4})",
    r"(?P<d>\d\d?)[-./](?P<m>\d\d?)[-./](?P<y>\d{4})",
    rf"{_MONTH_PATTERN} (?P<d>\d\d?),? (?P<y>\d{{4}})",
    rf"(?P<d>\d\d?) {_MONTH_PATTERN},? (?P<y>\d{{4}})",
)

# Minimum digits in an international number, and the digit count at which a shorter group after a space is excluded.
_SHORTEST_PHONE, _COMPLETE_PHONE = 8, 11
# Global unicast IPv6 addresses share their first three bits.
_IPV6_FREE_BITS = 125
# Script and category groups smaller than this are pooled, so that no character is forced to map to itself.
_MIN_ALPHABET_SIZE = 10
# Accents and vowel signs in the Basic Multilingual Plane, which attach to the preceding letter.
_COMBINING_MARKS = "".join(
    mark
    for mark in map(chr, range(1 << 16))
    if unicodedata.category(mark).startswith("M")
)

_alphabet_cache: dict[str, str] = {}


def pseudonymize(documents: DataFrame, key: bytes) -> DataFrame:
    """Return ``doc_id``, the pseudonymized ``text`` and the replacement ``spans`` for each row.

    Each span has a ``kind`` (email, iban, card, ssn, phone, ip or date) and ``start`` and ``end`` code point offsets
    into the new text. Candidates that fail validation are left unchanged. Null text stays null and has no spans.

    Null or duplicate IDs, duplicate rows and very long texts get no special handling. Extra columns are ignored,
    and empty input produces an empty result.
    """
    cipher = _create_cipher(key)
    texts = documents.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    output_schema = (
        "text string, spans array<struct<kind: string, start: int, end: int>>"
    )
    return map_column(
        texts, "text", lambda batch: _rewrite_batch(batch, cipher), output_schema
    )


def replace_personal_data(
    documents: DataFrame, key: bytes, restore: bool = False
) -> DataFrame:
    """Rewrite ``text`` as in :func:`pseudonymize`, preserving all other columns.

    With ``restore``, the same key recovers the original values; only padding and abbreviations in dates and IPv6
    addresses may differ. Null text stays null, other columns pass through regardless of name, and long texts are
    never truncated. Each input row produces one output row, so empty input produces an empty result.
    """
    cipher = _create_cipher(key)._replace(backwards=restore)
    rewrite_udf = arrow_udf(
        lambda texts: _rewrite_batch(texts, cipher)["text"], "string"
    )
    limit_batch_size(documents.sparkSession)
    return documents.withColumn("text", rewrite_udf(make_valid_utf8("text")))


def rewrite(text: str, cipher: Feistel) -> tuple[str, list[tuple[str, int, int]]]:
    """Return the text with its PII replaced, and a (kind, start, end) span for each replacement."""
    parts = []
    spans = []
    copied_until = 0
    output_length = 0
    position = 0
    while match := _PII_CANDIDATE_PATTERN.search(text, position):
        value = (
            _strip_trailing_number(match[0]) if match.lastgroup == "phone" else match[0]
        )
        pseudonym = _PII_HANDLERS[match.lastgroup][1](value, cipher)
        if pseudonym is None:
            position = match.start() + 1
            continue
        parts += [text[copied_until : match.start()], pseudonym]
        output_length += match.start() - copied_until + len(pseudonym)
        spans.append((match.lastgroup, output_length - len(pseudonym), output_length))
        copied_until = position = match.start() + len(value)
    return "".join([*parts, text[copied_until:]]), spans


def _create_cipher(key: bytes) -> Feistel:
    if not key:
        raise ValueError("Pseudonyms need a key")
    return Feistel(key)


def _rewrite_batch(texts: pa.Array, cipher: Feistel) -> Mapping[str, pa.Array | list]:
    candidate_mask = pc.fill_null(pc.match_substring_regex(texts, "[0-9@]"), False)
    rewritten, spans = [], [[]] * len(texts)
    for row in np.flatnonzero(as_numpy(candidate_mask)):
        text, spans[row] = rewrite(texts[row].as_py(), cipher)
        rewritten.append(text)
    return {
        "text": pc.replace_with_mask(
            texts, candidate_mask, pa.array(rewritten, texts.type)
        ),
        "spans": spans,
    }


def _pseudonymize_email(value: str, cipher: Feistel) -> str:
    """Pseudonymize an email address, preserving the top-level domain and each character's type, script and case."""
    characters = list(value)
    positions = [
        i
        for i, character in enumerate(value.rpartition(".")[0])
        if _is_name_character(character)
    ]
    symbols = [_to_reversible_lowercase(value[i]) for i in positions]
    replacements = cipher.permute_symbols(
        symbols, list(map(_get_alphabet, symbols)), "email"
    )
    for i, symbol, replacement in zip(positions, symbols, replacements):
        characters[i] = replacement if symbol == value[i] else replacement.upper()
    return "".join(characters)


def _is_name_character(character: str) -> bool:
    return character.isalnum() or character in _COMBINING_MARKS


def _to_reversible_lowercase(character: str) -> str:
    """Lowercase a character if the case conversion round-trips; otherwise return it unchanged."""
    return character.lower() if character.lower().upper() == character else character


def _get_alphabet(character: str) -> str:
    """Return the substitution alphabet for a non-uppercase letter, mark or digit, based on its script and category."""
    if character.isascii():
        return digits if character.isdigit() else ascii_lowercase
    if not _alphabet_cache:
        by_script = defaultdict(list)
        pooled = defaultdict(list)
        for candidate in filter(
            _is_name_character, map(chr, range(0x80, sys.maxunicode + 1))
        ):
            if _to_reversible_lowercase(candidate) == candidate:
                has_uppercase = (
                    candidate.upper() != candidate
                    and candidate.upper().lower() == candidate
                )
                script = unicodedata.name(candidate, "").partition(" ")[0]
                by_script[
                    has_uppercase,
                    script,
                    unicodedata.category(candidate),
                    ord(candidate) >> 16,
                ].append(candidate)
        for group, members in by_script.items():
            pooled[
                (
                    group
                    if len(members) >= _MIN_ALPHABET_SIZE
                    else (group[0], members[0] in _COMBINING_MARKS)
                )
            ] += members
        _alphabet_cache.update(
            {
                member: alphabet
                for alphabet in map("".join, pooled.values())
                for member in alphabet
            }
        )
    return _alphabet_cache[character]


def _pseudonymize_iban(value: str, cipher: Feistel) -> str | None:
    """Pseudonymize an IBAN, preserving the country code and any letters and recomputing the two check digits."""

    def compute_check_digits(account: str) -> str:
        number = "".join(
            str(int(symbol, 36))
            for symbol in f"{account}{value[:2]}00"
            if symbol != " "
        )
        return f"{98 - int(number) % 97:02d}"

    if value[2:4] != compute_check_digits(value[4:]):
        return None
    account = _replace_digits(
        value[4:],
        _permute_digits(_extract_digits(value[4:]), cipher, f"iban {value[:2]}"),
    )
    return value[:2] + compute_check_digits(account) + account


def _pseudonymize_card(value: str, cipher: Feistel) -> str | None:
    """Pseudonymize a card number, preserving the leading network digit and recomputing the Luhn check digit."""

    def append_luhn_digit(payload: str) -> str:
        weighted = (
            sum(divmod(int(digit) * (2 - i % 2), 10))
            for i, digit in enumerate(reversed(payload))
        )
        return payload + str(-sum(weighted) % 10)

    number = _extract_digits(value)
    if number[0] not in "23456" or number != append_luhn_digit(number[:-1]):
        return None
    return _replace_digits(
        value,
        append_luhn_digit(
            number[0] + _permute_digits(number[1:-1], cipher, f"card {number[0]}")
        ),
    )


def _pseudonymize_ssn(value: str, cipher: Feistel) -> str | None:
    parts = [int(part) for part in value.split("-")]
    valid_ranges = ([*range(1, 666), *range(667, 900)], range(1, 100), range(1, 10_000))
    if not all(part in valid_range for part, valid_range in zip(parts, valid_ranges)):
        return None
    return "{:03d}-{:02d}-{:04d}".format(
        *cipher.permute_symbols(parts, valid_ranges, "ssn")
    )


def _pseudonymize_phone(value: str, cipher: Feistel) -> str | None:
    """Map a North American number identically with or without its leading 1. Other numbers keep their first two digits."""
    number = _extract_digits(value)
    if value.startswith("+") and number[0] != "1":
        return _replace_digits(
            value, _pseudonymize_international_number(number, cipher)
        )
    # Area codes never start with 0 or 1, but a plus sign or parentheses identify even a mistyped phone number.
    first_digits = digits[:2] if number[-10] in digits[:2] else digits[2:]
    if first_digits == digits[:2] and not set(value) & set("+("):
        return None
    national_number = cipher.permute_symbols(
        number[-10:], [first_digits, *[digits] * 9], "phone"
    )
    return _replace_digits(value, number[:-10] + "".join(national_number))


def _pseudonymize_international_number(number: str, cipher: Feistel) -> str:
    """Apply a prefix-preserving permutation, so a number maps consistently even if the match has extra trailing digits."""
    permuted = number[:2] + _permute_digits(
        number[2:_SHORTEST_PHONE], cipher, f"phone {number[:2]}"
    )
    for i in range(_SHORTEST_PHONE, len(number)):
        permuted += _permute_digits(
            number[i], cipher, f"phone {(permuted if cipher.backwards else number)[:i]}"
        )
    return permuted


def _strip_trailing_number(phone: str) -> str:
    groups = phone.split(" ")
    for count in range(1, len(groups)):
        prefix = " ".join(groups[:count])
        if len(_extract_digits(prefix)) >= _COMPLETE_PHONE and len(groups[count]) < len(
            groups[count - 1]
        ):
            return prefix
    return phone


def _pseudonymize_ipv6_address(value: str, cipher: Feistel) -> str | None:
    """Pseudonymize an IPv6 address. Fully expanded input stays expanded; any other form is returned compressed."""
    try:
        prefix, suffix = divmod(int(ipaddress.IPv6Address(value)), 1 << _IPV6_FREE_BITS)
    except ValueError:
        return None
    permuted = ipaddress.IPv6Address(
        (prefix << _IPV6_FREE_BITS) + cipher.permute(suffix, 1 << _IPV6_FREE_BITS, "ip")
    )
    return (
        permuted.exploded
        if len(value) == len(permuted.exploded)
        else permuted.compressed
    )


def _pseudonymize_ip_address(value: str, cipher: Feistel) -> str | None:
    """Pseudonymize an IP address, preserving the digit count of each IPv4 octet."""
    if ":" in value:
        return _pseudonymize_ipv6_address(value, cipher)
    octets = value.split(".")
    valid_ranges = [
        (range(10), range(10, 100), range(100, 256))[len(octet) - 1] for octet in octets
    ]
    if not all(
        int(octet) in valid_range for octet, valid_range in zip(octets, valid_ranges)
    ):
        return None
    return ".".join(
        map(
            str,
            cipher.permute_symbols(
                [int(octet) for octet in octets], valid_ranges, "ip"
            ),
        )
    )


def _pseudonymize_date(value: str, cipher: Feistel) -> str | None:
    """Map a date consistently across formats. Days above 12 stay above 12, so they are never parsed as a month."""
    if not (parsed := _parse_date(value)):
        return None
    (original, match), permuted = parsed, None
    min_ordinal = FIRST_DATE.toordinal()
    num_days = (LAST_DATE - FIRST_DATE).days + 1
    while not permuted or (permuted.day > len(_MONTH_NAMES)) != (
        original.day > len(_MONTH_NAMES)
    ):
        permuted = date.fromordinal(
            min_ordinal
            + cipher.permute(
                (permuted or original).toordinal() - min_ordinal, num_days, "date"
            )
        )
    if match["m"].isdigit():
        width = min(len(match["m"]), len(match["d"]))
        month = f"{permuted.month:0{width}d}"
    else:
        width = 1 + match["d"].startswith("0")
        month = _MONTH_NAMES[permuted.month - 1][
            : None if match["m"] in _MONTH_NAMES else 3
        ]
    fields = {"y": str(permuted.year), "m": month, "d": f"{permuted.day:0{width}d}"}
    for field in sorted(fields, key=match.start, reverse=True):
        value = value[: match.start(field)] + fields[field] + value[match.end(field) :]
    return value


def _parse_date(value: str) -> tuple[date, re.Match] | None:
    for match in filter(
        None, (re.fullmatch(pattern, value) for pattern in _DATE_PATTERNS)
    ):
        month = _MONTH_NUMBERS.get(match["m"]) or int(match["m"])
        try:
            parsed_date = date(int(match["y"]), month, int(match["d"]))
        except ValueError:
            continue
        if FIRST_DATE <= parsed_date <= LAST_DATE:
            return parsed_date, match
    return None


def _extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def _replace_digits(value: str, new_digits: str) -> str:
    digit_iter = iter(new_digits)
    return re.sub(r"\d", lambda _: next(digit_iter), value)


def _permute_digits(number: str, cipher: Feistel, tweak: str) -> str:
    return "".join(cipher.permute_symbols(number, [digits] * len(number), tweak))


_EMAIL_PATTERN = (
    rf"(?u:[\w.%+-][\w.%+{_COMBINING_MARKS}-]{{0,63}}+@(?:[\w{_COMBINING_MARKS}-]{{1,63}}+\.){{1,8}}"
    rf"(?:[A-Za-z]{{2,24}}|[^\W\d_A-Za-z](?:[^\W\d_A-Za-z]|[{_COMBINING_MARKS}]){{1,23}}))"
)
# Maps each PII kind to its regex and the handler that validates and replaces a match. All quantifiers are bounded.
_PII_HANDLERS: dict[str, tuple[str, Callable[[str, Feistel], str | None]]] = {
    "email": (_EMAIL_PATTERN, _pseudonymize_email),
    "iban": (
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7} \d{1,4})",
        _pseudonymize_iban,
    ),
    "card": (
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymize_card,
    ),
    "ssn": (r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}|\+[2-9](?:[ .-]?\d){7,14}",
        _pseudonymize_phone,
    ),
    "ip": (
        r"\d{1,3}(?:\.\d{1,3}){3}|(?i:[23][\da-f]{3}(?:::?[\da-f]{1,4}){1,7}(?:::)?)",
        _pseudonymize_ip_address,
    ),
    "date": (re.sub(r"\?P<\w>", "?:", "|".join(_DATE_PATTERNS)), _pseudonymize_date),
}
# A match must not be part of a longer word or dotted number, but a date may be followed by a time component.
_PII_CANDIDATE_PATTERN = re.compile(
    r"(?<![A-Za-z\d])(?<!\d\.)(?:{})(?:(?=T\d\d:)|(?![A-Za-z\d]|\.\d))".format(
        "|".join(
            f"(?P<{kind}>{pattern})" for kind, (pattern, _) in _PII_HANDLERS.items()
        )
    ),
    re.ASCII,
)
