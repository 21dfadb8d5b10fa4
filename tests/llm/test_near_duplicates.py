"""Test near-duplicate grouping against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from billherald.llm import near_duplicates
from billherald.llm.minhash import compute_signatures
from billherald.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_documents_equal,
    make_documents_df,
    generate_words,
    split_words,
)


def apply_random_edits(words, seed, n_edits):
    rng = random.Random(seed)
    edited_words = list(words)
    for index in rng.sample(range(len(words)), n_edits):
        edited_words[index] = f"edit{rng.random()}"
    return edited_words


def apply_common_edits(words, seed):
    """Return a copy with deletions and replacements at a sample of 12 fixed positions, so copies share edits."""
    edit_positions = random.Random(seed).sample(range(10, 190, 15), 2 + seed % 9)
    return [
        f"x{i}" if i in edit_positions else word
        for i, word in enumerate(words)
        if i not in edit_positions[::3]
    ]


def generate_near_duplicate_rows():
    original = generate_words("original", 200)
    boilerplate = generate_words("boilerplate", 100)
    chain_words = generate_words("road", 400)
    texts = [original] * 30 + [[word.upper() for word in original]]
    # Add copies above and below the similarity threshold, texts sharing only boilerplate, and a chain of overlapping windows.
    texts += [apply_random_edits(original, seed, seed % 10) for seed in range(60)]
    texts += [apply_common_edits(original, seed) for seed in range(120)]
    texts += [boilerplate + generate_words(seed, 8 + seed % 25) for seed in range(50)]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 9)]
    # Sharing 8 of 10 shingles exactly meets the Jaccard threshold; 7 of 9 falls below it.
    texts += [
        generate_words("edge", 13),
        generate_words("edge", 11),
        generate_words("below", 12),
        generate_words("below", 10),
    ]
    texts += [["a", "b"], ["A", "b"], ["a", "b", "c"]]
    doc_ids = random.Random(1).sample(range(1000), len(texts))
    return [
        (doc_id, " ".join(words)) for doc_id, words in zip(doc_ids, texts)
    ] + EDGE_CASE_ROWS


def brute_force_near_duplicates(rows, shingle_size):
    shingle_sets = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(1, len(words) - shingle_size + 1))
        }
        - {()}
        for words in (split_words(text) for _, text in rows)
    ]
    groups = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        n_shared = len(shingle_sets[left] & shingle_sets[right])
        if n_shared and 100 * n_shared >= 80 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - n_shared
        ):
            for member in (merged := groups[left] | groups[right]):
                groups[member] = merged
    component_ids = (
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    )
    return Counter(
        zip((doc_id for doc_id, _ in rows), map(len, shingle_sets), component_ids)
    )


@pytest.mark.parametrize(
    "bins_per_band", [6, 1], ids=["default bands", "buckets full of strangers"]
)
def test_groups_match_brute_force(spark, bins_per_band):
    rows = generate_near_duplicate_rows()
    groups_df = group_near_duplicates(
        make_documents_df(spark, rows), shingle_words=4, bins_per_band=bins_per_band
    )
    assert Counter(
        groups_df.select("doc_id", "n_shingles", "component_id").collect()
    ) == brute_force_near_duplicates(rows, 4)


def test_grouping_copies_with_shared_edits_verifies_few_candidate_pairs(spark):
    def confirm_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return real_confirm(pairs_df, *args)

    original = generate_words("original", 200)
    rng = random.Random(3)
    real_confirm = near_duplicates._confirm
    pair_counts = []
    position_samples = (rng.sample(range(5, 195, 5), 6) for _ in range(1_000))
    texts = (
        " ".join(f"x{i}" if i in positions else word for i, word in enumerate(original))
        for positions in position_samples
    )
    rows = list(enumerate(texts))
    with patch.object(near_duplicates, "_confirm", confirm_spy):
        groups_df = group_near_duplicates(make_documents_df(spark, rows))
    assert Counter(
        groups_df.select("doc_id", "n_shingles", "component_id").collect()
    ) == brute_force_near_duplicates(rows, 5)
    assert sum(pair_counts) <= 48 * len(rows), pair_counts


def test_deduplication_keeps_one_row_per_group_with_all_columns(spark):
    original = generate_words("original", 200)
    duplicate_rows = [
        (7, " ".join(original)),
        (3, " ".join(apply_random_edits(original, 1, 2))),
        (None, " ".join(original)),
    ]
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, duplicate_rows + EDGE_CASE_ROWS)
    )
    assert_documents_equal(
        spark, deduplicated_df, [duplicate_rows[1], *dict.fromkeys(EDGE_CASE_ROWS)]
    )


def test_handles_empty_input(spark):
    assert_documents_equal(
        spark, drop_near_duplicates(make_documents_df(spark, [])), []
    )


@pytest.mark.parametrize("size", [10, 100, 3000])
def test_densified_signatures_estimate_jaccard_similarity(size):
    rng, match_rates = np.random.default_rng(size), []
    for _ in range(100):
        union = rng.integers(-(2**63), 2**63 - 1, size)
        left = np.sort(union[: size * 8 // 10])
        right = np.sort(union[size * 2 // 10 :])
        left_signature, right_signature = compute_signatures(
            np.append(left, right), np.array([0, len(left), 2 * len(left)]), 288
        )
        assert np.isin(left_signature, left).all()
        match_rates.append(np.mean(left_signature == right_signature))
    assert np.mean(match_rates) == pytest.approx(0.6, abs=0.02)
