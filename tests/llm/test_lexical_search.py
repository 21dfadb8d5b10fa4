"""Test ranked search against brute-force scoring of every query-document pair."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from billherald.llm import lexical_search
from billherald.llm.document_tree import DocumentTree, QueryItems, TopDocuments
from billherald.llm.lexical_search import search, split_terms
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    generate_words,
)


def extract_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force_search(documents, queries, top_k):
    doc_term_counts = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text in documents
        if extract_terms(text)
    ]
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    idf_weights = {
        term: math.floor(
            1000 * math.log((2 * len(doc_term_counts) + 2) / (2 * freq + 1))
        )
        for term, freq in doc_freqs.items()
    }
    n_terms = sum(counts.total() for _, counts in doc_term_counts)
    hits = []
    for item_id, text in set(queries):
        query_counts, scored_docs = Counter(extract_terms(text)), []
        for doc_id, counts in doc_term_counts:
            norm = 75 + 25 * counts.total() * len(doc_term_counts) // n_terms
            shared_terms = query_counts.keys() & counts.keys()
            score = sum(
                query_counts[t]
                * idf_weights[t]
                * (10**9 * counts[t] // (1000 * counts[t] + 12 * norm))
                for t in shared_terms
            )
            scored_docs += [(doc_id, score)] * (score > 0)
        scored_docs.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0]))
        hits += [
            (item_id, rank, *hit)
            for rank, hit in enumerate(scored_docs[:top_k], start=1)
        ]
    return Counter(hits)


def run_search(spark, documents, queries, **options):
    queries_df = make_documents_df(spark, queries).withColumnRenamed(
        "doc_id", "item_id"
    )
    return Counter(
        map(
            tuple,
            search(
                make_documents_df(spark, documents), queries_df, **options
            ).collect(),
        )
    )


@settings(max_examples=200)
@given(st.lists(st.text("aZz09/:@[`{_ \0\x7f\x80É日😀"), max_size=5))
def test_split_terms_matches_reference_regex(texts):
    terms, offsets = split_terms(pa.array(texts, pa.string()))
    actual = [
        [term.decode() for term in terms[start:end].to_pylist()]
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [extract_terms(text) for text in texts]


def test_search_matches_brute_force_with_duplicates_and_common_term(spark):
    documents = [
        (i, " ".join(["everywhere", *generate_words(max(i, 200), 5 + i // 200 * 40)]))
        for i in range(600)
    ]
    queries = [(i, " ".join(generate_words(i, i % 12))) for i in range(300)] + [
        (300, "everywhere")
    ]
    expected = brute_force_search(documents, queries, 20)
    assert run_search(spark, documents, queries) == expected and len(expected) > 4_000


def test_handles_edge_case_documents_and_queries_with_small_blocks_and_trees(
    spark, monkeypatch
):
    monkeypatch.setattr(lexical_search, "TREE_CELLS", 100)
    tied_docs = [(doc_id, "a tie") for doc_id in (5, None, 2**63 - 1, -3)]
    documents = [
        *EDGE_CASE_ROWS,
        *tied_docs,
        (1, "one " * 70_000),
        *((i, " ".join(generate_words(i, 30))) for i in range(10, 50)),
    ]
    queries = [*EDGE_CASE_ROWS, (1, "TIE, tie!"), (2, "unheard"), (3, "École")]
    actual = run_search(spark, documents, queries, top=4, block_characters=60_000)
    assert actual == brute_force_search(documents, queries, 4)
    assert [
        doc_id for _, _, doc_id, _ in sorted(hit for hit in actual if hit[0] == 1)
    ] == [-3, 5, 2**63 - 1, None]


@pytest.mark.parametrize(
    ("texts", "items"),
    [([], EDGE_CASE_ROWS), (EDGE_CASE_ROWS, []), (EDGE_CASE_ROWS[:3], EDGE_CASE_ROWS)],
)
def test_empty_documents_or_queries_return_no_hits(spark, texts, items):
    assert not run_search(spark, texts, items)


def test_tree_shares_path_prefixes_and_tracks_node_bounds():
    counts = np.array(
        [[1, 2, 0, 0], [3, 1, 0, 5], [2, 0, 4, 0], [0, 0, 0, 1]], np.uint8
    )
    tree = DocumentTree(counts, np.array([90, 80, 70, 100]), np.arange(4))
    assert [
        sorted(children)
        for children in np.split(tree.children, tree.child_offsets[5:-1])
    ] == [[0, 1], [2, 4], [3, 5]]
    assert tree.max_counts[4:].tolist() == [[3, 2, 0, 5], [3, 2, 4, 5], [3, 2, 4, 5]]
    assert tree.min_norms[4:].tolist() == [80, 70, 70]


def test_search_prunes_most_tree_nodes():
    counts = np.random.default_rng(1).poisson(8 / np.arange(1, 301), (4_000, 300))
    tree = DocumentTree(counts, np.full(4_000, 100), np.arange(4_000))
    top_docs = TopDocuments(1, 5)
    terms = np.array([3, 50, 120, 299])
    weights = np.array([100, 1500, 2500, 3500])
    assert (
        tree.search(QueryItems(np.array([0, 4]), terms, weights), top_docs)
        < len(tree.max_counts) / 4
    )
    scores = (10**9 * counts[:, terms] // (1000 * counts[:, terms] + 1200)) @ weights
    assert (
        top_docs.places[0].tolist() == np.argsort(-scores, kind="stable")[:5].tolist()
    )
