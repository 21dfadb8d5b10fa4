"""URL filtering with glob-based allow and block rules. All rules are evaluated in a single pass, without a shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
)

from billherald.llm.batches import as_numpy, map_column
from billherald.llm.documents import sanitize_text
from billherald.llm.wildcards import GlobAutomaton

ALLOW, BLOCK = "allow", "block"

# Keywords that block a host when they appear as a token delimited by dots or hyphens.
BLOCKED_HOST_KEYWORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "pills",
    "poker",
    "porn",
    "spam",
    "xxx",
)

# Separates host from path. Neither can contain it, so a wildcard cannot match across the two.
_SEPARATOR = "#"


class Rule(NamedTuple):
    """An allow or block rule for ``host`` and its subdomains, limited to the prefix ``path``. Both are globs."""

    verdict: str
    host: str
    path: str = ""

    @property
    def name(self) -> str:
        """The rule name shown in results, such as ``example.org/news/``."""
        return self.host + self.path


BLOCKED_HOST_RULES = tuple(
    Rule(BLOCK, f"{prefix}{word}{suffix}*")
    for word in BLOCKED_HOST_KEYWORDS
    for prefix in ("", "*-")
    for suffix in ".-"
)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    fallback_rules: Sequence[Rule] = BLOCKED_HOST_RULES,
    default: str = ALLOW,
    bare_hosts: bool = True,
) -> DataFrame:
    """Classify each ``url``, returning ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``fallback_rule``.

    The longest matching rule in ``rules`` takes precedence, not counting wildcards, and block rules win ties.
    If none matches, ``fallback_rules`` are applied the same way. If none of those matches, the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. Null or duplicate IDs and very long
    URLs get no special treatment. Extra columns are ignored, and empty input produces an empty result. See
    :func:`canonical_parts` for ``bare_hosts``.
    """
    if invalid_verdicts := {
        default,
        *(rule.verdict for rule in (*rules, *fallback_rules)),
    } - {ALLOW, BLOCK}:
        raise ValueError(
            f"A verdict is {ALLOW} or {BLOCK}, not {sorted(invalid_verdicts)}"
        )
    rules, fallback_rules = (
        sorted(tier, key=_precedence) for tier in (rules, fallback_rules)
    )
    automaton = GlobAutomaton(
        [
            f"*.{rule.host.lower()}{_SEPARATOR}{rule.path}*"
            for rule in rules + fallback_rules
        ]
    )
    outcomes = pa.Table.from_pylist(
        [{"rule": None, "verdict": default, "fallback_rule": None}]
        + [{"rule": rule.name, "verdict": rule.verdict} for rule in rules]
        + [
            {"fallback_rule": rule.name, "verdict": rule.verdict}
            for rule in fallback_rules
        ]
    ).to_batches()[0]

    def classify_batch(match_keys: pa.Array) -> dict[str, pa.Array]:
        results = outcomes.take(automaton.first_matches(as_numpy(match_keys)) + 1)
        return {name: results[name].cast(pa.string()) for name in results.column_names}

    url_parts = pages.select("page_id", *canonical_parts("url", bare_hosts))
    with_match_key = url_parts.withColumn(
        "subject", concat(lit("."), "host", lit(_SEPARATOR), "path")
    )
    return map_column(
        with_match_key,
        "subject",
        classify_batch,
        "rule string, verdict string, fallback_rule string",
    )


def canonical_parts(url: Column | str, bare_hosts: bool = True) -> list[Column]:
    """Extract a URL's ASCII-lowercased ``host`` and its ``path``, dropping the scheme, query and fragment.

    With ``bare_hosts``, also strip user info, port and trailing dot from the host so they cannot bypass a rule.
    """
    host, path = (
        regexp_extract(sanitize_text(url), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    if bare_hosts:
        host = regexp_replace(
            substring_index(host, "@", -1), r"\.?(:[0-9]{0,5})?\z", ""
        )
    return [
        translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
    ]


def _precedence(rule: Rule) -> tuple[int, bool, str]:
    return (
        -sum(character not in "*?" for character in rule.name),
        rule.verdict != BLOCK,
        rule.name,
    )
