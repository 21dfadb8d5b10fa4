"""Tests for the string kernel and for the toxicity classifier on unseen sentences. The insults are synthetic test data."""

import math
import random
import re
from collections import Counter
from itertools import accumulate, combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from billherald.llm.documents import read_table
from billherald.llm.kernel_svm import DROPPING_COST, Bags, fit_svm
from billherald.llm.letter_windows import JOINING_COST, LetterWindows
from billherald.llm.queries import TOXICITY_THRESHOLD, toxicity_scores
from billherald.llm.string_kernel import (
    DECAY,
    compute_subsequence_weights,
    kernel_matrix,
    kernel_sums,
    to_symbols,
)
from billherald.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_words
from tests.support import make_df

INSULTS = ("blockhead", "numbskull", "nitwit", "scoundrel")


def make_sentence(seed, *extra_words):
    words = generate_words(seed, 12)
    for word in extra_words:
        words.insert(random.Random(seed).randrange(12), word)
    return " ".join(words) + "."


def labels(spark, rows):
    return make_df(
        spark,
        "doc_id long, toxic int, text int",
        [dict(doc_id=doc_id, toxic=toxic) for doc_id, toxic in rows],
    )


def max_margin_with_deletions(svm, word):
    def margin(variant):
        return svm.margins(to_symbols([variant]))[0]

    variants = [word]
    while margin(word) > -1 and len(variants) <= 2 and len(last := variants[-1]) > 4:
        variants.append(
            max(
                (
                    last[:position] + last[position + 1 :]
                    for position in range(1, len(last) - 1)
                ),
                key=margin,
            )
        )
    return max(
        margin(variant) - DROPPING_COST * n_deletions
        for n_deletions, variant in enumerate(variants)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, make_sentence(doc_id, *INSULTS[doc_id % 9 :][:1]))
        for doc_id in range(600)
    ]
    label_rows = [(doc_id, int(doc_id % 9 < len(INSULTS))) for doc_id in range(600)]
    edge_case_labels = [
        (9001, 1),
        (9002, 0),
        (9005, 0),
        (9005, 0),
        (9006, None),
        (9008, 0),
        (None, 1),
        (77_777, 1),
    ]
    return train_toxicity(
        make_documents_df(spark, rows + EDGE_CASE_ROWS),
        labels(spark, label_rows + edge_case_labels),
    )


def test_kernel_matches_brute_force_subsequence_enumeration():
    def features(word):
        weights = Counter()
        for (start, first_char), (_, second_char), (end, third_char) in combinations(
            enumerate(f" {word} "), 3
        ):
            weights[first_char + second_char + third_char] += DECAY ** (end - start - 2)
        return {
            subsequence: weight / math.hypot(*weights.values())
            for subsequence, weight in weights.items()
        }

    words = ["a", "nitwit", "niitwit", "banana", "bandana", "crème", "x" * 20]
    expected = [
        [
            sum(w * features(b).get(s, 0) for s, w in features(a).items())
            for b in words[:4]
        ]
        for a in words
    ]
    symbols = to_symbols(words)
    coefficients = np.array([1.0, -2.0, 0.5, 3.0])
    assert kernel_matrix(symbols, symbols[:4]) == pytest.approx(
        np.array(expected), abs=1e-5
    )
    subsequence_weights = compute_subsequence_weights(symbols[:4], coefficients)
    assert kernel_sums(symbols, subsequence_weights) == pytest.approx(
        expected @ coefficients, abs=1e-5
    )


def test_flags_obfuscated_insults_but_not_clean_sentences(spark, model):
    obfuscated_insults = [
        "NITWIT!",
        "block-head",
        "n.i.t.w.i.t",
        "n i t w i t",
        "bloockhead",
        "numbskulll",
        "scoundxrel",
    ]
    toxic = [
        make_sentence(1000 + i, word)
        for i, word in enumerate([*INSULTS, *obfuscated_insults])
    ]
    toxic.append(" ".join([*generate_words("long", 30_000), "scoundrel"]))
    clean = [make_sentence(seed) for seed in range(2000, 2200)]
    rows = (
        score_toxicity(make_documents_df(spark, list(enumerate(toxic + clean))), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score >= TOXICITY_THRESHOLD for row in rows] == [True] * len(toxic) + [
        False
    ] * len(clean)
    assert [row.worst_word for row in rows[:8]] == [
        *INSULTS,
        "nitwit",
        "blockhead",
        "nitwit",
        "nitwit",
    ]


def test_space_separated_letters_score_same_as_joined_word(spark, model):
    filler = "".join(generate_words("filler", 100))
    long_words = ["youaresuchablockheadx", f"{filler[:92]}blockhead", filler]
    long_words += [f"blockhead{filler}", f"{filler[:95]}blockhead{filler}"]
    spaced_rows, joined_rows = (
        score_toxicity(make_documents_df(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
        for texts in (map(" ".join, long_words), long_words)
    )
    assert [row.score >= TOXICITY_THRESHOLD for row in spaced_rows] == [
        True,
        True,
        False,
        True,
        True,
    ]
    assert [row.worst_word for row in spaced_rows] == [
        row.worst_word for row in joined_rows
    ]
    assert [row.score for row in spaced_rows] == pytest.approx(
        [row.score for row in joined_rows]
    )


def test_detects_insult_embedded_in_long_word_or_split_by_space(spark, model):
    filler = "".join(generate_words("filler", 30))
    texts = [
        f"{filler[:position]}numbskull{filler[position:]}" for position in range(25)
    ]
    texts += [
        make_sentence(split_at, f"{'numbskull'[:split_at]} {'numbskull'[split_at:]}")
        for split_at in range(1, 9)
    ]
    assert (
        score_toxicity(make_documents_df(spark, list(enumerate(texts))), model)
        .filter(f"score < {TOXICITY_THRESHOLD}")
        .isEmpty()
    )


def test_window_scores_match_brute_force_over_word_spans(model):
    texts = [
        make_sentence(seed, "nit wit").rstrip(".").split() for seed in range(20)
    ] + [list("blockhead" * 3), []]
    spans_by_start = [
        accumulate(words[start:]) for words in texts for start in range(len(words))
    ]
    margins_by_start = (
        model.machine.margins(to_symbols([span for span in spans if len(span) <= 20]))
        for spans in spans_by_start
    )
    word_margins = (
        max_margin_with_deletions(model.machine, word)
        for words in texts
        for word in words
    )
    expected = np.array(
        [
            max([word_margin, *span_margins[1:] - JOINING_COST])
            for word_margin, span_margins in zip(word_margins, margins_by_start)
        ]
    )
    windows = LetterWindows(pa.array(map(" ".join, texts)))
    assert windows.best(model.machine, -np.inf)[0] == pytest.approx(expected, abs=1e-5)
    # Pruning may skip a window that starts one word early, but must keep each text's highest-scoring window.
    pruned_margins = windows.best(model.machine, model.least_opening)[0]
    starts = windows.words.offsets[:-2]
    assert np.maximum.reduceat(pruned_margins, starts) == pytest.approx(
        np.maximum.reduceat(expected, starts), abs=1e-5
    )


def test_letter_deletion_margins_match_reference(model):
    words = [
        "nixtwqit",
        "nitwzit",
        "bloqckhexad",
        "nitw",
        "a",
        "numbskull" * 2,
        *INSULTS,
        *generate_words("words", 200),
    ]
    _, margins = model.machine.worst_forms(to_symbols(words))
    assert margins == pytest.approx(
        [max_margin_with_deletions(model.machine, word) for word in words], abs=1e-5
    )
    assert margins[0] > max(0, model.machine.margins(to_symbols(words[:1]))[0])


def test_training_is_robust_to_rounding_errors_in_margins():
    def noisy_kernel_sums(symbols, subsequence_weights):
        return kernel_sums(symbols, subsequence_weights) * rng.normal(
            1, 1e-9, len(symbols)
        )

    windows = LetterWindows(
        pa.array([make_sentence(seed, *INSULTS[seed % 9 :][:1]) for seed in range(300)])
    )
    bags = Bags(
        windows.symbols,
        windows.words.places,
        windows.words.offsets,
        np.arange(300) % 9 < len(INSULTS),
    )
    svm, rng = fit_svm(bags), np.random.default_rng(0)
    with patch("billherald.llm.kernel_svm.kernel_sums", noisy_kernel_sums):
        noisy_svm = fit_svm(bags)
    assert noisy_svm.margins(bags.symbols) == pytest.approx(
        svm.margins(bags.symbols), abs=1e-5
    )


def test_worst_word_ties_resolve_to_first_occurrence(spark, model):
    # The last characters are 100 code points apart, so the kernel maps them to the same symbol.
    word_a, word_b = "nitwit\u4e00", "nitwit\u4e64"
    scores_df = score_toxicity(
        make_documents_df(
            spark, [(1, f"{word_a} {word_b}"), (2, f"{word_b} {word_a}")]
        ),
        model,
    )
    assert dict(scores_df.select("doc_id", "worst_word").collect()) == {
        1: word_a,
        2: word_b,
    }


def test_scores_edge_case_rows_low_and_handles_empty_input(spark, model):
    rows = score_toxicity(
        make_documents_df(spark, EDGE_CASE_ROWS, partitions=8), model
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score < TOXICITY_THRESHOLD for row in rows
    )
    assert (
        score_toxicity(make_documents_df(spark, EDGE_CASE_ROWS[:3]), model)
        .select("score")
        .collect()
        == [(0,)] * 3
    )
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize("marks", [[], [(9004, 1)]], ids=["no labels", "one class"])
def test_scores_are_zero_without_both_classes(spark, marks):
    documents_df = make_documents_df(spark, EDGE_CASE_ROWS)
    assert {
        row.score
        for row in score_toxicity(
            documents_df, train_toxicity(documents_df, labels(spark, marks))
        ).collect()
    } == {0}


def test_held_out_precision_and_recall_on_sample_table(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    held_out_df = (
        toxicity_scores(spark, data_dir)
        .filter("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    counts = Counter(held_out_df.select("toxic", "predicted").collect())
    assert counts[1, 1] >= 0.9 * (counts[1, 1] + counts[1, 0]) and counts[
        1, 1
    ] >= 0.9 * (counts[1, 1] + counts[0, 1])


def test_held_out_recall_on_sample_table_with_obfuscated_insults(spark, data_root):
    documents_df, labels_df = (
        read_table(spark, f"{data_root}/sf0.1", name)
        for name in ("documents", "labels")
    )
    held_out_filter = "crc32(string(doc_id)) % 3 = 1"
    rng = random.Random(1)
    trained_model = train_toxicity(
        documents_df, labels_df.filter(f"NOT {held_out_filter}")
    )
    texts = sorted(
        row.text.lower()
        for row in documents_df.join(
            labels_df.filter(f"{held_out_filter} AND toxic = 1"), "doc_id"
        ).collect()
    )
    words = sorted(
        {
            word
            for text in texts
            for word in re.findall(r"\w+", text)
            if 1 < len(word) <= 20
        }
    )
    insults = {
        word
        for word, margin in zip(words, trained_model.machine.margins(to_symbols(words)))
        if margin > 0
    }

    def compute_recall(alphabet, n_insertions):
        def obfuscate(match):
            word = match[0]
            for character in rng.choices(alphabet, k=n_insertions * (word in insults)):
                word = (
                    word[: (position := rng.randrange(1, len(word)))]
                    + character
                    + word[position:]
                )
            return word

        obfuscated_df = make_documents_df(
            spark,
            [
                (doc_id, re.sub(r"\w+", obfuscate, text))
                for doc_id, text in enumerate(texts)
            ],
        )
        return score_toxicity(obfuscated_df, trained_model).filter(
            f"score >= {TOXICITY_THRESHOLD}"
        ).count() / len(texts)

    assert (
        compute_recall(" ", 1) >= 0.9
        and compute_recall("abcdefghijklmnopqrstuvwxyz", 2) >= 0.9
    )
