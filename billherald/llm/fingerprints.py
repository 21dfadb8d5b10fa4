"""Merkle tree fingerprints for documents, built with native Spark functions only.

The root hashes a text's sections, each section hashes its paragraphs, and each paragraph hashes its sentences. Every
character belongs to a sentence, so two root hashes are equal if and only if the texts are, and an edit changes only
the hashes on its path to the root.

A paragraph is a line plus its trailing line breaks. A section ends at a blank line or at a content-defined boundary,
determined by the paragraph hash (about one paragraph in eight). Texts without blank lines are therefore still split
into sections, and inserting a paragraph does not shift the existing boundaries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_union,
    arrays_zip,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    get,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    struct,
    transform,
    when,
)

from billherald.llm.documents import select_texts, sanitize_text

_PARAGRAPH_PATTERN = r"[^\n]+[\r\n]*|[\r\n]+"
_SENTENCE_PATTERN = r"[^.!?]+[.!?]*|[.!?]+"
# Hex digests that sort before this value start with 0 or 1 (one in eight).
_SECTION_BOUNDARY_HASHES = "2"


def build_merkle_tree(text: Column | str) -> Column:
    """Build a text's Merkle tree: a root ``hash`` and ``sections``, each with a ``hash`` and ``paragraphs``.

    Each paragraph has a ``hash``, a zero-based ``number``, ``n_chars`` and the hashes of its ``sentences``. Null text
    is treated as empty and produces a root with no sections.
    """

    def build_paragraph(paragraph_text: Column, index: Column) -> Column:
        sentence_hashes = transform(
            _extract_matches(paragraph_text, _SENTENCE_PATTERN),
            lambda s: _hash("sentence", s),
        )
        return _bind_once(
            sentence_hashes,
            lambda hashes: struct(
                _branch_hash("paragraph", hashes),
                index.alias("number"),
                length(paragraph_text).alias("n_chars"),
                (
                    paragraph_text.endswith("\n\n") | paragraph_text.endswith("\n\r\n")
                ).alias("before_blank_line"),
                hashes.alias("sentences"),
            ),
        )

    paragraphs = transform(
        _extract_matches(sanitize_text(text), _PARAGRAPH_PATTERN), build_paragraph
    )
    return _build_branch("root", _bind_once(paragraphs, _build_sections), "sections")


def fingerprint(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (the root hash) and the full ``tree`` for each row, without a shuffle.

    Null or duplicate IDs, duplicate rows and very long texts get no special handling. Extra columns are ignored, and
    empty input produces an empty result.
    """
    trees_df = select_texts(documents).select(
        "doc_id", build_merkle_tree("text").alias("tree")
    )
    return trees_df.select("doc_id", col("tree.hash").alias("fingerprint"), "tree")


def tree_similarity(tree: Column, other: Column) -> Column:
    """Return the Dice coefficient of two trees' distinct nodes: 1 only for identical texts, 0 for no overlap."""
    hashes = _node_hashes(tree)
    other_hashes = _node_hashes(other)
    n_common = size(array_intersect(hashes, other_hashes))
    n_union = size(array_union(hashes, other_hashes))
    return _bind_once(n_common, lambda n: 2 * n / (n + n_union))


def first_difference(tree: Column, other: Column) -> Column:
    """Return the index of the first paragraph that differs between two trees, or null if the texts are identical."""

    def first_mismatch(left: Column, right: Column) -> Column:
        pairs = arrays_zip(
            *(
                coalesce(side, array()).alias(n)
                for n, side in (("left", left), ("right", right))
            )
        )
        return get(
            F.filter(
                pairs,
                lambda pair: ~pair["left"]["hash"].eqNullSafe(pair["right"]["hash"]),
            ),
            0,
        )

    sections = first_mismatch(tree["sections"], other["sections"])
    paragraphs = _bind_once(
        sections,
        lambda pair: first_mismatch(
            pair["left"]["paragraphs"], pair["right"]["paragraphs"]
        ),
    )
    return _bind_once(
        paragraphs,
        lambda pair: coalesce(pair["left"]["number"], pair["right"]["number"]),
    )


def compare_versions(documents: DataFrame, *version_cols: str) -> DataFrame:
    """Add the ``fingerprint`` of each row's ``text`` and compare the text with each of ``version_cols``.

    For each column ``v``, adds ``v_fingerprint``, ``v_likeness`` and ``v_first_difference``, overwriting existing
    columns with those names. Null text is treated as empty, texts are never truncated, and the row count is preserved.
    """
    tree_cols = {name: f"_{name}_tree" for name in ("text", *version_cols)}
    base_tree = col(tree_cols["text"])
    output_cols = {"fingerprint": base_tree["hash"]}
    for name in version_cols:
        version_tree = col(tree_cols[name])
        output_cols[f"{name}_fingerprint"] = version_tree["hash"]
        output_cols[f"{name}_likeness"] = tree_similarity(base_tree, version_tree)
        output_cols[f"{name}_first_difference"] = first_difference(
            base_tree, version_tree
        )
    trees_df = documents.withColumns(
        {tree_col: build_merkle_tree(name) for name, tree_col in tree_cols.items()}
    )
    return trees_df.withColumns(output_cols).drop(*tree_cols.values())


def locate_edits(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute a paragraph-level diff of two :func:`fingerprint` results. The original texts are not required.

    Matching nodes are pruned top-down: roots, then sections, then paragraphs. Each output row has ``doc_id``,
    ``change`` (added or removed), ``paragraph`` (its index in the version that contains it), ``n_chars`` and ``times``
    (the number of occurrences added or removed). Moved paragraphs are not reported. A document present in only one
    version is reported as fully added or removed. Rows with the same ID, including null, are treated as one document.
    """

    def get_unmatched_nodes(df: DataFrame) -> DataFrame:
        is_added, node = col("times") > 0, col("node")
        net_counts_df = df.groupBy("doc_id", "node.hash").agg(
            F.sum("times").alias("times"),
            F.min(when(is_added, node)).alias("new"),
            F.min(when(~is_added, node)).alias("old"),
        )
        return net_counts_df.filter("times != 0").selectExpr(
            "doc_id", "times", "IF(times > 0, new, old) AS node"
        )

    old_roots_df = before.selectExpr("doc_id", "-1 AS times", "tree AS node")
    unmatched_df = get_unmatched_nodes(
        old_roots_df.union(after.selectExpr("doc_id", "1", "tree"))
    )
    for children_col in ("node.sections", "node.paragraphs"):
        unmatched_df = get_unmatched_nodes(
            unmatched_df.select("doc_id", "times", explode(children_col).alias("node"))
        )
    change_expr = "IF(times > 0, 'added', 'removed') AS change"
    return unmatched_df.selectExpr(
        "doc_id",
        change_expr,
        "node.number AS paragraph",
        "node.n_chars",
        "abs(times) AS times",
    )


def _build_sections(paragraphs: Column) -> Column:
    def is_section_end(paragraph: Column) -> Column:
        is_last = paragraph["number"] == size(paragraphs) - 1
        return (
            is_last
            | paragraph["before_blank_line"]
            | (paragraph["hash"] < _SECTION_BOUNDARY_HASHES)
        )

    def build_section(ends: Column, index: Column) -> Column:
        prev_end = coalesce(get(ends, index - 1), lit(-1))
        return _build_branch(
            "section",
            F.slice(paragraphs, prev_end + 2, ends[index] - prev_end),
            "paragraphs",
        )

    section_ends = F.filter(paragraphs, is_section_end)["number"]
    return _bind_once(
        section_ends,
        lambda ends: transform(ends, lambda _, index: build_section(ends, index)),
    )


def _node_hashes(tree: Column) -> Column:
    def get_section_hashes(section: Column) -> Column:
        paragraphs = section["paragraphs"]
        return concat(
            array(section["hash"]), paragraphs["hash"], flatten(paragraphs["sentences"])
        )

    return concat(
        array(tree["hash"]), flatten(transform(tree["sections"], get_section_hashes))
    )


def _build_branch(node_type: str, children: Column, field: str) -> Column:
    return _bind_once(
        children,
        lambda nodes: struct(
            _branch_hash(node_type, nodes["hash"]), nodes.alias(field)
        ),
    )


def _branch_hash(node_type: str, child_hashes: Column) -> Column:
    return _hash(node_type, array_join(child_hashes, "")).alias("hash")


def _hash(node_type: str, content: Column) -> Column:
    """Hash content with a node type prefix (domain separation), so text cannot collide with an internal node."""
    return sha2(concat(lit(f"{node_type}:"), content), 256)


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``. Spark would otherwise recompute each reference inside an array function."""
    return transform(array(value), func)[0]
