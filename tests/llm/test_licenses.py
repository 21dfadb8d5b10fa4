"""Test license notice detection and SPDX expressions. The notices are synthetic and do not apply to this file."""

import random
import re

import pytest

from billherald.llm.licenses import FAMILIES, evaluate_expression, scan_licenses
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df

TAG = "SPDX-License-Identifier:"
EXPECTED_FINDINGS = {
    "© Someone. ALL rights\nreserved.": (["reserved"], 1.0, [2], []),
    "Under CC BY-NC 4.0, cc by cc by": (["cc-by", "cc-by-nc"], 0.8, [1, 1, 6, 8], []),
    "the GNU Lesser General Public License": (["gpl", "lgpl"], 0.4, [2, 3], []),
    "acc by, cc bye, small rights reserved, cc byé": ([], 0.0, [], []),
    f"/* é {TAG} MIT OR CC-BY-NC-4.0 */": (
        ["cc-by", "cc-by-nc", "mit"],
        0.1,
        [6, 6],
        ["MIT OR CC-BY-NC-4.0"],
    ),
    f"<!-- {TAG} (MIT or GPL-2.0+) and MPL -->": (
        ["gpl", "mit", "mpl"],
        0.4,
        [],
        ["(MIT OR GPL-2.0+) AND MPL"],
    ),
    f"{TAG} MIT is first.\n{TAG} Apache-2.0.": (
        ["apache", "mit"],
        0.2,
        [],
        ["MIT", "Apache-2.0"],
    ),
    f"{TAG} (MIT OR\nBSD-3-Clause)": (["unknown"], 0.9, [], ["(MIT OR"]),
    "word " * 100_000 + "MIT License": (["mit"], 0.1, [100_000], []),
}


def test_detects_notice_positions_and_spdx_tags(spark):
    rows = (
        scan_licenses(make_documents_df(spark, list(enumerate(EXPECTED_FINDINGS))))
        .orderBy("doc_id")
        .collect()
    )
    actual = [
        (
            row.labels,
            row.score,
            [notice.word for notice in row.notices],
            row.expressions,
        )
        for row in rows
    ]
    assert actual == list(EXPECTED_FINDINGS.values())


def test_notices_match_brute_force_phrase_search(spark):
    phrases = [
        phrase.split() for family in FAMILIES.values() for phrase in family.phrases
    ]
    rng = random.Random(1)
    texts = [
        "".join(
            rng.choice([word, word.upper()]) + rng.choice([" ", " ", "-", ",\n", "é "])
            for phrase in rng.choices(phrases, k=20)
            for word in phrase[rng.randrange(2) :]
        )
        for _ in range(100)
    ]
    for row in scan_licenses(
        make_documents_df(spark, list(enumerate(texts)))
    ).collect():
        words = re.findall(r"\w+", texts[row.doc_id].lower())
        expected = [
            (i, " ".join(phrase))
            for i in range(len(words))
            for phrase in phrases
            if words[i : i + len(phrase)] == phrase
        ]
        assert sorted((notice.word, notice.phrase) for notice in row.notices) == sorted(
            expected
        )


def test_edge_case_rows_and_empty_input_have_no_findings(spark):
    rows = scan_licenses(make_documents_df(spark, EDGE_CASE_ROWS)).collect()
    assert [row[2:] for row in rows] == [([], [], [], 0.0)] * len(EDGE_CASE_ROWS)
    assert {row.doc_id: row.n_words for row in rows}.items() >= {
        9001: 0,
        9003: 0,
        9005: 4,
        9008: 60_000,
    }.items()
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("expression", "restriction"),
    [
        ("MIT OR Apache-2.0 AND GPL-3.0-only", 0.1),
        ("( MIT OR Apache-2.0 ) AND GPL-3.0-only", 0.6),
        ("GPL-3.0-only AND Apache-2.0 OR MIT", 0.1),
        ("AGPL-3.0 AND GPL-2.0 WITH Classpath-exception-2.0", 0.7),
        ("GPL-2.0 WITH Classpath-exception-2.0 AND MIT", 0.5),
        ("LicenseRef-Own OR CC-BY-NC-SA-4.0", 0.8),
        ("( " * 5000 + "MIT" + " )" * 5000, 0.1),
    ],
    ids=lambda value: str(value)[:50],
)
def test_expressions_follow_spdx_operator_precedence(expression, restriction):
    assert evaluate_expression(expression.split())[0] == restriction


@pytest.mark.parametrize(
    "expression",
    ["", "MIT OR", "OR MIT", "MIT MIT", "( MIT", "MIT )", "( )", "MIT AND OR MIT"],
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(ValueError):
        evaluate_expression(expression.split())
