"""Tests for URL filter rules and the glob automaton that matches them. All hosts are fictitious."""

import random
from fnmatch import fnmatchcase

import pytest

from billherald.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from billherald.llm.wildcards import GlobAutomaton
from tests.support import make_df

RULES = [
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "cdn?.example.*", "/*.exe"),
    Rule(ALLOW, "tie.test", "/a*"),
    Rule(BLOCK, "tie.test", "/*b"),
]
EXPECTED_VERDICTS = {
    "https://WWW.Example.ORG/es/1?next=/en/#top": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        BLOCK,
    ),
    "http://user:pw@example.org.:8080/es/": (
        "example.org",
        "/es/",
        "example.org/es/",
        BLOCK,
    ),
    "https://example.org/ES/1": ("example.org", "/ES/1", "org/", ALLOW),
    "https://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
    "https://example.org.test/es/": ("example.org.test", "/es/", None, ALLOW),
    "https://a.test/b.example.org/es/": ("a.test", "/b.example.org/es/", None, ALLOW),
    "https://example.org?to=http://x/es/": ("example.org", "", None, ALLOW),
    "ftp://cdné.example.net/a/b.exe": (
        "cdné.example.net",
        "/a/b.exe",
        "cdn?.example.*/*.exe",
        BLOCK,
    ),
    "https://tie.test/ab": ("tie.test", "/ab", "tie.test/*b", BLOCK),
    "https://m.best-casino.test/": ("m.best-casino.test", "/", None, BLOCK),
    "https://casino.example.org/": ("casino.example.org", "/", "org/", ALLOW),
    "https://alphabets.test/casino.html": (
        "alphabets.test",
        "/casino.html",
        None,
        ALLOW,
    ),
    "https://example.org/es/"
    + "x" * 20_000: ("example.org", "/es/" + "x" * 20_000, "example.org/es/", BLOCK),
    "example.org/es/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}
SCHEMA = "page_id long, url string, host int, subject int, verdict int"


def test_longest_matching_rule_takes_precedence(spark):
    ids = [None, 1, 1, *range(3, len(EXPECTED_VERDICTS))]
    pages_df = make_df(
        spark,
        SCHEMA,
        [dict(page_id=page_id, url=url) for page_id, url in zip(ids, EXPECTED_VERDICTS)]
        * 2,
    )
    expected = [
        (page_id, *verdict) for page_id, verdict in zip(ids, EXPECTED_VERDICTS.values())
    ]
    assert [row[:5] for row in classify_urls(pages_df, RULES).collect()] == expected * 2


def test_handles_empty_pages_or_rules_and_rejects_invalid_verdict(spark):
    assert classify_urls(make_df(spark, SCHEMA, []), RULES).collect() == []
    page_df = make_df(spark, SCHEMA, [dict(page_id=1, url="https://a.test/")])
    assert classify_urls(page_df, [], [], default=BLOCK).collect() == [
        (1, "a.test", "/", None, BLOCK, None)
    ]
    with pytest.raises(ValueError, match="deny"):
        classify_urls(page_df, [Rule("deny", "test")])


@pytest.mark.parametrize("count", [1, 12, 300])
def test_automaton_matches_sequential_fnmatch(count):
    rng = random.Random(count)
    patterns = [
        "".join(rng.choices("aabbé?*", k=rng.randrange(14))) for _ in range(count)
    ]
    patterns.sort(key=lambda pattern: pattern.count("*") - len(pattern))
    subjects = [
        "".join(rng.choices("aabbé😀", k=rng.randrange(16))) for _ in range(1500)
    ]
    expected = [
        next(
            (i for i, pattern in enumerate(patterns) if fnmatchcase(subject, pattern)),
            -1,
        )
        for subject in subjects
    ]
    assert GlobAutomaton(patterns).first_matches(subjects).tolist() == expected
