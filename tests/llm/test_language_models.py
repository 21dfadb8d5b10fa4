"""Test the sharded language models against in-memory reference implementations of the textbook formulas."""

import math
import random
import string
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from billherald.llm import batches, shards
from billherald.llm.documents import read_table, select_texts
from billherald.llm.katz import good_turing_discounts, score_katz, train_katz
from billherald.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    modified_discounts,
    compute_perplexities,
    train_kneser_ney,
)
from billherald.llm.shards import pack, scatter, unpack
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_words,
    split_words,
)
from tests.support import session_settings

START, END, UNKNOWN = " start", " end", " unknown"
TRAINING_ROWS = [
    (i, " ".join(generate_words(i, 5 + i % 40))) for i in range(600)
] + EDGE_CASE_ROWS[:-2]
SCORING_ROWS = (
    TRAINING_ROWS[::10]
    + [(1000 + i, " ".join(generate_words(1000 + i, 30))) for i in range(20)]
    + EDGE_CASE_ROWS
)


@pytest.fixture(autouse=True)
def several_blocks_and_shards(spark, monkeypatch):
    monkeypatch.setattr(batches, "BATCH_BYTES", 4000)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


def ngrams(text, order):
    tokens = [START] * (order - 1) + split_words(text) + [END]
    return [
        tuple(tokens[start : start + order]) for start in range(len(tokens) - order + 1)
    ]


def group_by_context(counts):
    grouped = defaultdict(dict)
    for ngram, count in counts.items():
        grouped[ngram[:-1]][ngram[-1]] = count
    return grouped


def reference_katz(order, discounts, training_rows=TRAINING_ROWS):
    counts_by_context = group_by_context(
        Counter(
            ngram
            for n in range(1, order + 1)
            for _, text in training_rows
            for ngram in ngrams(text, n)
        )
    )

    @cache
    def discounted_probs(context):
        discounted_counts = {
            word: count - discounts[len(context)][min(count, 6)]
            for word, count in counts_by_context[context].items()
        }
        total = sum(counts_by_context[context].values()) + (
            discounted_counts == counts_by_context[context]
        )
        return {word: count / total for word, count in discounted_counts.items()}

    @cache
    def backoff_weight(context):
        return (1 - sum(discounted_probs(context).values())) / (
            1
            - sum(
                probability((*context[1:], word)) for word in discounted_probs(context)
            )
        )

    word_counts = Counter(
        {word: count for word, count in counts_by_context[()].items() if word != END}
    )
    alphabet = bytes(range(256)).translate(
        None, (string.whitespace + string.ascii_uppercase).encode()
    )
    byte_counts = Counter("".join(word_counts.elements()).encode() + alphabet)
    n_bytes = byte_counts.total()
    word_end_prob = (word_counts.total() + 1) / n_bytes

    def spelling_log_prob(word):
        continuation_log_prob = (len(word.encode()) - 1) * math.log10(1 - word_end_prob)
        return (
            sum(math.log10(byte_counts[byte] / n_bytes) for byte in word.encode())
            + continuation_log_prob
            + math.log10(word_end_prob)
        )

    oov_mass = 1 - sum(10 ** spelling_log_prob(word) for word in word_counts)

    def score(ngram):
        is_known = ngram[-1] in counts_by_context[()]
        return math.log10(probability(ngram)) + (
            0 if is_known else spelling_log_prob(ngram[-1]) - math.log10(oov_mass)
        )

    @cache
    def probability(ngram):
        context, word = ngram[:-1], ngram[-1]
        if word in discounted_probs(context):
            return discounted_probs(context)[word]
        return (
            backoff_weight(context) * probability(ngram[1:])
            if context
            else 1 - sum(discounted_probs(()).values())
        )

    return probability, counts_by_context, score


def reference_kneser_ney(order):
    counts = {
        order: Counter(
            ngram for _, text in TRAINING_ROWS for ngram in ngrams(text, order)
        )
    }
    for n in range(order - 1, 0, -1):
        raw_counts, continuation_counts = Counter(
            g for _, t in TRAINING_ROWS for g in ngrams(t, n)
        ), Counter(g[1:] for g in counts[n + 1])
        counts[n] = {
            ngram: (
                raw_counts[ngram] if ngram[0] == START else continuation_counts[ngram]
            )
            for ngram in raw_counts
        }
    counts_by_context = group_by_context(
        {ngram: count for level in counts.values() for ngram, count in level.items()}
    )
    discounts = {}
    for n, level in counts.items():
        count_of_counts = Counter(level.values())
        scale = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
        discounts[n] = [
            0,
            *(
                count
                - (count + 1)
                * scale
                * count_of_counts[count + 1]
                / count_of_counts[count]
                for count in (1, 2, 3)
            ),
        ]

    @cache
    def context_totals(context):
        return sum(counts_by_context[context].values()), sum(
            discounts[len(context) + 1][min(c, 3)]
            for c in counts_by_context[context].values()
        )

    def probability(ngram):
        lower_order_prob = (
            probability(ngram[1:]) if len(ngram) > 1 else 1 / (len(counts[1]) + 1)
        )
        count, (total, discount_mass) = counts_by_context[ngram[:-1]].get(
            ngram[-1], 0
        ), context_totals(ngram[:-1])
        return (
            (
                count
                - discounts[len(ngram)][min(count, 3)]
                + discount_mass * lower_order_prob
            )
            / total
            if total
            else lower_order_prob
        )

    return probability, counts_by_context


def assert_sums_to_one(probability, counts_by_context, order):
    contexts = [context for context in counts_by_context if len(context) == order - 1][
        :5
    ]
    for context in [*contexts, (UNKNOWN,) * (order - 1)]:
        assert sum(
            probability((*context, word)) for word in [*counts_by_context[()], UNKNOWN]
        ) == pytest.approx(1, abs=1e-9)


def assert_scores_match(actual, expected):
    """Assert that rows match in any order: IDs and token counts exactly, remaining values approximately."""
    sorted_rows = (
        sorted(rows, key=lambda row: (str(row[0]), row[1]))
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows, strict=True):
        assert actual_row[:2] == expected_row[:2] and actual_row[2:] == pytest.approx(
            expected_row[2:], rel=1e-9
        )


@pytest.mark.parametrize(
    ("order", "short_codes", "fan_out"),
    [(2, 1 << 20, 2), (3, 50, 256)],
    ids=["bigrams in two hops", "hashed trigrams"],
)
def test_katz_scores_match_reference(spark, monkeypatch, order, short_codes, fan_out):
    monkeypatch.setattr(shards, "FAN_OUT", fan_out)
    monkeypatch.setattr(shards, "_NGRAMS_PER_BUNDLE", 700)
    model = train_katz(make_documents_df(spark, TRAINING_ROWS), order, short_codes)
    probability, counts_by_context, score = reference_katz(order, model.discounts)
    assert model.discounts[1].any() and model.vocabulary.complete == (short_codes > 50)
    assert_sums_to_one(probability, counts_by_context, order)
    expected = [
        (
            doc_id,
            len(doc_ngrams),
            sum(ngram[-1] in counts_by_context[()] for ngram in doc_ngrams),
            sum(map(score, doc_ngrams)),
        )
        for doc_id, doc_ngrams in (
            (doc_id, ngrams(text, order)) for doc_id, text in SCORING_ROWS
        )
    ]
    assert_scores_match(
        score_katz(make_documents_df(spark, SCORING_ROWS), model)
        .drop("base_score")
        .collect(),
        expected,
    )


def test_katz_model_trained_on_empty_input_returns_zero_log_probability(spark):
    model = train_katz(make_documents_df(spark, []))
    assert score_katz(make_documents_df(spark, [(1, "two words")]), model).drop(
        "base_score"
    ).collect() == [(1, 3, 0, 0.0)]
    assert score_katz(make_documents_df(spark, []), model).collect() == []


def test_kneser_ney_perplexities_match_reference(spark):
    probability, counts_by_context = reference_kneser_ney(3)
    assert_sums_to_one(probability, counts_by_context, 3)
    expected = [
        (
            doc_id,
            len(doc_ngrams),
            math.exp(
                -sum(map(math.log, map(probability, doc_ngrams))) / len(doc_ngrams)
            ),
        )
        for doc_id, doc_ngrams in (
            (doc_id, ngrams(text, 3)) for doc_id, text in SCORING_ROWS
        )
    ]
    model = train_kneser_ney(select_texts(make_documents_df(spark, TRAINING_ROWS)), 3)
    assert_scores_match(
        compute_perplexities(
            select_texts(make_documents_df(spark, SCORING_ROWS)), model
        ).collect(),
        expected,
    )


@pytest.mark.parametrize("order", [2, 3])
def test_leave_one_out_matches_retraining_without_document(spark, order):
    leave_out_rows = [
        (2000, " ".join(generate_words(2000, 40) * 2 + ["solitary"] * 3)),
        (2001, TRAINING_ROWS[30][1] + " solitary"),
    ]
    training_df = select_texts(make_documents_df(spark, TRAINING_ROWS + leave_out_rows))
    model = train_kneser_ney(training_df, order)
    unseen_df = select_texts(
        make_documents_df(spark, [(3000, leave_out_rows[0][1] + " more")])
    )
    expected = compute_perplexities(unseen_df, model).collect()
    for doc_id, _ in leave_out_rows:
        retrained_model = train_kneser_ney(
            training_df.filter(f"doc_id IS DISTINCT FROM {doc_id}"), order
        )
        vocabulary = retrained_model.vocabulary._replace(
            n_distinct=model.vocabulary.n_distinct
        )
        reference_model = model._replace(
            vocabulary=vocabulary, levels=retrained_model.levels
        )
        expected += compute_perplexities(
            training_df.filter(f"doc_id = {doc_id}"), reference_model
        ).collect()
    scoring_df = (
        training_df.filter("doc_id IN (2000, 2001)")
        .union(unseen_df)
        .selectExpr("*", "doc_id < 3000 AS learned")
        .coalesce(1)
    )
    assert_scores_match(
        compute_perplexities(scoring_df, model, leave_out="learned")
        .drop("learned")
        .collect(),
        expected,
    )


def test_good_turing_discount_mass_equals_singleton_count():
    count_of_counts = np.array([0, 1000, 300, 140, 80, 50, 35], float)
    discounts = good_turing_discounts(count_of_counts)
    assert (
        discounts @ count_of_counts == pytest.approx(1000)
        and discounts[0] == discounts[6] == 0
    )
    assert discounts[1] == pytest.approx(1 - (2 * 300 / 1000 - 0.21) / (1 - 0.21))


@pytest.mark.parametrize(
    "numbers",
    [
        [0, 900, 600, 90, 130, 40, 50],
        [0, 3, 50, 90, 200, 300, 900],
        [0, 60, 30, 20, 15, 12, 10],
        [0, 9, 0, 0, 4, 0, 0],
    ],
    ids=["many pairs", "rising", "slope of -1", "gaps"],
)
def test_invalid_good_turing_estimates_are_smoothed_preserving_discount_mass(numbers):
    discounts = good_turing_discounts(np.array(numbers, float))
    assert (
        discounts @ numbers == pytest.approx(numbers[1])
        and discounts[0] == discounts[6] == 0
    )
    assert all(0 < discounts[count] < count for count in range(1, 6))


def test_singletons_are_almost_fully_discounted_without_other_low_counts():
    assert good_turing_discounts(np.array([0, 99, 0, 0, 0, 0, 2.0])) == pytest.approx(
        [0, 0.99, 0, 0, 0, 0, 0]
    )


def test_oov_mass_is_preserved_with_duplicate_documents(spark):
    rows_with_duplicates = TRAINING_ROWS + TRAINING_ROWS[::3]
    model = train_katz(make_documents_df(spark, rows_with_duplicates))
    for order, discounts in enumerate(model.discounts, start=1):
        counts = list(
            Counter(
                ngram
                for _, text in rows_with_duplicates
                for ngram in ngrams(text, order)
            ).values()
        )
        assert discounts.take(counts, mode="clip").sum() == pytest.approx(
            counts.count(1)
        )
    probability, counts_by_context, score = reference_katz(
        2, model.discounts, rows_with_duplicates
    )
    assert_sums_to_one(probability, counts_by_context, 2)
    word_counts = list(counts_by_context[()].values())
    assert probability((UNKNOWN,)) == pytest.approx(
        word_counts.count(1) / sum(word_counts)
    )
    (row,) = score_katz(
        make_documents_df(spark, [(1, "ba unheard ce")]), model
    ).collect()
    assert row.score == pytest.approx(sum(map(score, ngrams("ba unheard ce", 2))))


def test_random_strings_score_below_nearly_all_held_out_documents(spark, data_root):
    documents_df = read_table(spark, f"{data_root}/sf0.001", "documents").select(
        "doc_id", "text"
    )
    rng = random.Random(1)
    # Generate synthetic gibberish from random letters.
    words = [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 10)))
        for _ in range(2_000)
    ]
    gibberish_df = make_documents_df(
        spark, [(-1, " ".join(words[start::20])) for start in range(20)]
    ).select(*documents_df.columns)
    scored_df = score_katz(
        documents_df.filter("doc_id % 2 = 0").union(gibberish_df),
        train_katz(documents_df.filter("doc_id % 2 = 1")),
    )
    rows = scored_df.selectExpr("doc_id", "score / n_tokens AS score").collect()
    max_gibberish_score = max(row.score for row in rows if row.doc_id < 0)
    assert (
        np.mean([row.score > max_gibberish_score for row in rows if row.doc_id >= 0])
        >= 0.9
    )


@pytest.mark.parametrize(
    "numbers", [[0, 900, 60, 20, 200], [0, 3, 50, 90, 900], [0, 9, 0, 0, 4]]
)
def test_invalid_kneser_ney_estimates_are_smoothed(numbers):
    discounts = modified_discounts(np.array(numbers, float))
    assert (
        all(0 < discounts[count] < count for count in (1, 2, 3))
        and tuple(discounts) != FALLBACK_DISCOUNTS
    )


def test_sparse_counts_use_fallback_discounts():
    assert not good_turing_discounts(np.array([0, 0, 5, 0, 0, 0, 9.0])).any()
    assert tuple(modified_discounts(np.array([0, 7, 0, 0, 0.0]))) == FALLBACK_DISCOUNTS


def test_pack_unpack_round_trip():
    for matrix in (
        np.array([[1, -(2**63), 7], [2**63 - 1, 0, 5]]),
        np.eye(3) / 3,
        np.zeros((0, 4), int),
    ):
        assert np.array_equal(unpack(pack(matrix)), matrix)


def test_packing_hashes_with_short_codes_has_low_size_overhead():
    rng = np.random.default_rng(1)
    short_codes = rng.integers(0, 1000, (2, 50_000))
    mixed_codes = np.where(
        rng.random(short_codes.shape) < 0.03,
        rng.integers(-(2**63), 0, short_codes.shape),
        short_codes,
    )
    assert np.array_equal(unpack(pack(mixed_codes)), mixed_codes)
    assert (
        len(pack(mixed_codes)) - len(pack(short_codes)) < 16 * (mixed_codes < 0).sum()
    )


def test_shared_first_word_does_not_cause_shard_skew():
    keys = np.array([np.full(90_000, 3), np.maximum(np.arange(90_000), 30_000)])
    shard_sizes = [
        unpack(shard["keys"]).shape[1]
        for shard in scatter(keys, [np.ones(90_000, int)], 20)
    ]
    assert sum(shard_sizes) == 60_000 and max(shard_sizes) < 1.1 * 60_000 / 20
