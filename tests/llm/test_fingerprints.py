"""Test that Merkle roots match only for identical texts and that edits can be located from the trees alone."""

import hashlib
import re
from collections import Counter

from pyspark.sql.functions import col, lit

from billherald.llm.fingerprints import (
    compare_versions,
    fingerprint,
    first_difference,
    tree_similarity,
    locate_edits,
    build_merkle_tree,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_words
from tests.support import make_df, get_physical_plan

LINES = [f"{' '.join(generate_words(i, 6))}. Line {i}!\n" for i in range(60)]
TEXT = "".join(LINES)


def reference_node_hashes(text):
    """Return all node hashes in the text's Merkle tree, with the root hash last."""

    def hash_node(kind, parts):
        node_hashes.append(
            hashlib.sha256(f"{kind}:{''.join(parts)}".encode()).hexdigest()
        )
        return node_hashes[-1]

    node_hashes, sections = [], [[]]
    for paragraph in re.findall(r"[^\n]+[\r\n]*|[\r\n]+", text or ""):
        sentences = re.findall(r"[^.!?]+[.!?]*|[.!?]+", paragraph)
        sections[-1].append(
            hash_node(
                "paragraph", (hash_node("sentence", sentence) for sentence in sentences)
            )
        )
        if sections[-1][-1][0] in "01" or paragraph.endswith(("\n\n", "\n\r\n")):
            sections.append([])
    hash_node(
        "root", (hash_node("section", section) for section in sections if section)
    )
    return node_hashes


def test_root_hashes_match_reference_and_are_unique_per_text(spark):
    similar_texts = [
        TEXT,
        TEXT + "\n",
        "\n" + TEXT,
        TEXT.upper(),
        "a\nb",
        "a\n\nb",
        "a\r\n\r\nb",
        "b\na",
        "x.\n" * 20_000,
    ]
    rows = [*enumerate(similar_texts), *EDGE_CASE_ROWS]
    fingerprints_df = fingerprint(make_documents_df(spark, rows)).drop("tree")
    actual = fingerprints_df.collect()
    assert Counter(actual) == Counter(
        (doc_id, reference_node_hashes(text)[-1]) for doc_id, text in rows
    )
    assert len({row.fingerprint for row in actual}) == len(
        {text or "" for _, text in rows}
    )
    assert not re.search("Python|Pandas|MapInArrow", get_physical_plan(fingerprints_df))


def test_similarity_decreases_with_edit_size_and_first_difference_is_located(spark):
    variants = [
        TEXT,
        TEXT + "More.",
        TEXT.replace("Line 41!", "Line 41?"),
        "".join(LINES[:30]),
        "Other.",
        None,
    ]
    pairs_df = make_df(
        spark,
        "text string, other string",
        [dict(text=TEXT, other=variant) for variant in variants] + [{}],
    )
    trees_df = pairs_df.select(
        build_merkle_tree("text").alias("one"),
        build_merkle_tree("other").alias("other"),
    )
    left, right = col("one"), col("other")
    comparison_df = trees_df.select(
        tree_similarity(left, right).alias("share"),
        first_difference(left, right).alias("place"),
    )
    (same, longer, changed, half, unrelated, null, both_null), diff_positions = zip(
        *comparison_df.collect()
    )
    assert diff_positions == (None, 60, 41, 30, 0, 0, None)
    assert (
        same == both_null == 1 > longer > 0.9
        and 1 > changed > 0.9 > half > unrelated == null == 0
    )


def test_version_similarity_matches_reference(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (length, "".join(LINES[:length]) + "Another end.")
            for length in range(0, 61, 6)
        ),
        (61, TEXT),
    ]
    comparisons = compare_versions(
        make_documents_df(spark, rows).withColumn("first", lit(TEXT)), "first"
    ).collect()
    base_hashes = reference_node_hashes(TEXT)
    for row in comparisons:
        row_hashes = reference_node_hashes(row.text)
        assert (row.fingerprint, row.first_fingerprint, row.tree) == (
            row_hashes[-1],
            base_hashes[-1],
            "untouched",
        )
        assert row.first_likeness == 2 * len({*row_hashes} & {*base_hashes}) / (
            len({*row_hashes}) + len({*base_hashes})
        )
    assert {row.doc_id: row.first_first_difference for row in comparisons}[
        30
    ] == 30 and len(comparisons) == len(rows)


def test_edits_are_located_by_paragraph(spark):
    edited_lines = [
        "New first line.\n",
        *LINES[:20],
        "Replaced.\n",
        *LINES[21:50],
        *LINES[51:],
    ]
    before = [(1, TEXT), (2, TEXT), (3, "Gone."), (4, "Once.\n"), *EDGE_CASE_ROWS]
    after = [
        (1, "".join(edited_lines)),
        (2, "".join(LINES[::-1])),
        (4, "Once.\n" * 3),
        *EDGE_CASE_ROWS,
    ]
    edits_df = locate_edits(
        fingerprint(make_documents_df(spark, before)),
        fingerprint(make_documents_df(spark, after)),
    )
    assert sorted(edits_df.collect()) == [
        (1, "added", 0, 16, 1),
        (1, "added", 21, 10, 1),
        (1, "removed", 20, len(LINES[20]), 1),
        (1, "removed", 50, len(LINES[50]), 1),
        (3, "removed", 0, 5, 1),
        (4, "added", 0, 6, 2),
    ]


def test_handles_empty_input(spark):
    empty_df = fingerprint(make_documents_df(spark, []))
    assert empty_df.collect() == locate_edits(empty_df, empty_df).collect() == []
