"""Detect license notices and SPDX expressions in documents.

An Aho-Corasick automaton finds all notice phrases and SPDX identifier tags in a single pass over a text's words, so
matching ignores case, punctuation and line breaks within a phrase. The expression after a tag is evaluated with the
shunting-yard algorithm. No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from billherald.llm.batches import Record, as_numpy, map_column
from billherald.llm.documents import select_texts


class LicenseFamily(NamedTuple):
    """A license family's reuse restriction score (0 to 1), notice phrases and SPDX identifiers."""

    restriction: float
    phrases: tuple[str, ...] = ()
    identifiers: tuple[str, ...] = ()


UNKNOWN = "unknown"

# License families by label. An identifier also matches its versions and variants, such as GPL-3.0-only.
FAMILIES = {
    "public-domain": LicenseFamily(
        0.0,
        ("cc0", "into the public domain", "the unlicense"),
        ("cc0", "unlicense", "0bsd"),
    ),
    "mit": LicenseFamily(
        0.1,
        ("mit license", "mit licence", "permission is hereby granted free of charge"),
        ("mit",),
    ),
    "bsd": LicenseFamily(
        0.1,
        ("bsd license", "redistribution and use in source and binary forms"),
        ("bsd", "isc", "zlib"),
    ),
    "apache": LicenseFamily(0.2, ("apache license", "apache licence"), ("apache",)),
    "cc-by": LicenseFamily(0.2, ("cc by", "creative commons attribution"), ("cc-by",)),
    "mpl": LicenseFamily(0.4, ("mozilla public license",), ("mpl",)),
    "epl": LicenseFamily(0.4, ("eclipse public license",), ("epl",)),
    "lgpl": LicenseFamily(
        0.4,
        ("lesser general public license", "library general public license"),
        ("lgpl",),
    ),
    "cc-by-sa": LicenseFamily(
        0.5, ("cc by sa", "creative commons attribution sharealike"), ("cc-by-sa",)
    ),
    "gfdl": LicenseFamily(0.5, ("free documentation license",), ("gfdl",)),
    "gpl": LicenseFamily(0.6, ("general public license", "gnu gpl"), ("gpl",)),
    "agpl": LicenseFamily(0.7, ("affero general public license",), ("agpl",)),
    "cc-by-nd": LicenseFamily(
        0.8, ("cc by nd", "creative commons attribution noderivatives"), ("cc-by-nd",)
    ),
    "cc-by-nc": LicenseFamily(
        0.8, ("cc by nc", "creative commons attribution noncommercial"), ("cc-by-nc",)
    ),
    UNKNOWN: LicenseFamily(0.9),
    "reserved": LicenseFamily(
        1.0,
        (
            "all rights reserved",
            "alle rechte vorbehalten",
            "todos los derechos reservados",
        ),
    ),
}
# Amount by which an SPDX WITH exception lowers a license's restriction score.
EXCEPTION_DISCOUNT = 0.1

_SPDX_TAG = "spdx license identifier"
_WORD_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_WORD_NORMALIZATION_TABLE = b"".join(
    bytes([byte]).lower() if _WORD_PATTERN.match(bytes([byte])) else b" "
    for byte in range(256)
)
_EXPRESSION_TOKEN = re.compile(
    rb"[ \t:]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?)"
)
_PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}
_FAMILY_OF_IDENTIFIER = {
    identifier: label
    for label, family in FAMILIES.items()
    for identifier in family.identifiers
}

_SCAN_RESULT_FIELDS = {
    "n_words": "long",
    "notices": "array<struct<word: long, phrase: string, label: string>>",
    "expressions": "array<string>",
    "labels": "array<string>",
    "score": "double",
}


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Scan each document for license notices and SPDX expressions.

    Returns ``doc_id``, ``n_words``, ``notices``, ``expressions``, sorted distinct ``labels`` and ``score`` per row.

    Words are runs of ASCII alphanumeric and non-ASCII characters. ``notices`` lists every phrase match, including
    overlaps, with the 0-based index of its first word. ``score`` is the highest applicable restriction score; a phrase
    nested in a longer phrase or in an expression is not scored separately. An expression that is malformed or names
    an unlisted license is labeled unknown. Null texts and texts without license terms score 0.

    Null or duplicate ids, duplicate rows and very long texts get no special handling. Extra columns are ignored, and
    empty input gives an empty result.
    """

    def scan_batch(texts: pa.Array) -> dict[str, list]:
        automaton = _build_automaton()
        results = [
            _scan_text(text, automaton) for text in as_numpy(texts.cast(pa.binary()))
        ]
        return {
            name: [result[name] for result in results] for name in _SCAN_RESULT_FIELDS
        }

    return map_column(
        select_texts(documents),
        "text",
        scan_batch,
        ", ".join(map(" ".join, _SCAN_RESULT_FIELDS.items())),
    )


def evaluate_expression(tokens: list[str]) -> tuple[float, set[str]]:
    """Return an SPDX expression's restriction score and labels. AND takes the higher score and OR the lower."""
    stack: list[tuple[float, set[str]]] = []
    for token in _to_postfix(tokens):
        if token not in _PRECEDENCE:
            label = _get_license_family(token)
            stack.append((FAMILIES[label].restriction, {label}))
            continue
        (right, right_labels), (left, left_labels) = stack.pop(), stack.pop()
        if token == "WITH":
            stack.append((max(0.0, round(left - EXCEPTION_DISCOUNT, 6)), left_labels))
        else:
            stack.append(
                (
                    (max if token == "AND" else min)(left, right),
                    left_labels | right_labels,
                )
            )
    return stack[0]


def _to_postfix(tokens: list[str]) -> list[str]:
    """Convert infix tokens to postfix with the shunting-yard algorithm. Raise ``ValueError`` if malformed."""
    output = []
    operator_stack = []
    expects_operand = True
    for token in tokens:
        if expects_operand == (token == ")" or token in _PRECEDENCE):
            raise ValueError(f"Misplaced {token}")
        if token == "(":
            operator_stack.append(token)
        elif expects_operand:
            output.append(token)
        else:
            while operator_stack and _PRECEDENCE.get(
                operator_stack[-1], 0
            ) >= _PRECEDENCE.get(token, 1):
                output.append(operator_stack.pop())
            if token != ")":
                operator_stack.append(token)
            elif not operator_stack or operator_stack.pop() != "(":
                raise ValueError("A bracket was never opened")
        expects_operand = token == "(" or token in _PRECEDENCE
    if expects_operand or "(" in operator_stack:
        raise ValueError("The expression breaks off")
    return output + operator_stack[::-1]


def _get_license_family(identifier: str) -> str:
    parts = identifier.lower().removesuffix("+").split("-", 3)
    prefixes = ("-".join(parts[:length]) for length in range(len(parts), 0, -1))
    return next(filter(None, map(_FAMILY_OF_IDENTIFIER.get, prefixes)), UNKNOWN)


def _build_automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for label, phrases in [
        (None, [_SPDX_TAG]),
        *((label, family.phrases) for label, family in FAMILIES.items()),
    ]:
        for phrase in phrases:
            automaton.add_word(f" {phrase} ", (phrase, label))
    automaton.make_automaton()
    return automaton


def _scan_text(text: bytes, automaton: ahocorasick.Automaton) -> Record:
    words = text.translate(_WORD_NORMALIZATION_TABLE).split()
    word_matches = _WORD_PATTERN.finditer(text)
    words_consumed = 0
    notices = []
    expressions = []
    labels = set()
    score = 0.0
    scored_end = 0
    for start, end, phrase, label in sorted(
        _find_matches(words, automaton), key=lambda match: (match[0], -match[1])
    ):
        if label:
            notices.append((start, phrase, label))
            labels.add(label)
            if end > scored_end:
                score = max(score, FAMILIES[label].restriction)
                scored_end = end
        elif end > scored_end:
            tag_end = next(islice(word_matches, end - words_consumed - 1, None)).end()
            words_consumed = end
            tokens = list(_tokenize_expression(text, tag_end))
            try:
                restriction, expression_labels = evaluate_expression(tokens)
            except ValueError:
                restriction, expression_labels = FAMILIES[UNKNOWN].restriction, {
                    UNKNOWN
                }
            expressions.append(" ".join(tokens).replace("( ", "(").replace(" )", ")"))
            labels |= expression_labels
            score = max(score, restriction)
            scored_end = end + len(_WORD_PATTERN.findall(expressions[-1].encode()))
    return dict(
        zip(
            _SCAN_RESULT_FIELDS,
            (len(words), notices, expressions, sorted(labels), score),
        )
    )


def _find_matches(
    words: list[bytes], automaton: ahocorasick.Automaton
) -> Iterator[tuple[int, int, str, str | None]]:
    """Yield ``(start, end, phrase, label)`` for each match, using word indices with an exclusive end."""
    joined_text = b" ".join([b"", *words, b""]).decode("latin-1")
    char_offset = 0
    end = 0
    for last_space, (phrase, label) in automaton.iter(joined_text):
        end = end + joined_text.count(" ", char_offset, last_space)
        char_offset = last_space
        yield end - len(phrase.split()), end, phrase, label


def _tokenize_expression(text: bytes, position: int) -> Iterator[str]:
    """Yield SPDX tokens from ``position`` until a line break, a comment marker, or prose after a complete operand."""
    after_operand = False
    while match := _EXPRESSION_TOKEN.match(text, position):
        token, position = match[1].decode(), match.end()
        is_operator = token.upper() in _PRECEDENCE
        if after_operand and not is_operator and token != ")":
            return
        after_operand = not is_operator and token != "("
        yield token.upper() if is_operator else token
