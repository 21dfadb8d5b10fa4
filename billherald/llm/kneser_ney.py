"""An interpolated modified Kneser-Ney model (Chen and Goodman, "An Empirical Study of Smoothing Techniques", 1998).

Each order applies one of three discounts, for n-gram counts of 1, 2 and 3+, and uses the discounted mass to interpolate
with the next lower order. Lower orders use continuation counts (distinct preceding words) instead of raw counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp

from billherald.llm import ngrams
from billherald.llm.batches import Record
from billherald.llm.ngrams import END, START, Evidence, NgramLevel, Splitter, Vocabulary
from billherald.llm.shards import regroup, store, unpack
from billherald.llm.words import hash_columns, lower_case_words, is_run_start
from billherald.session import scratch_scope

ORDER = 2
# Discounts for counts 0, 1, 2 and 3+, used when fewer than two distinct counts from 1 to 4 are observed.
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)

# A context's total count, and the number of distinct words that follow it once, twice and three or more times.
_CONTEXT_MEASURES = ("total", "once", "twice", "more")


class KneserNeyModel(NamedTuple):
    """A vocabulary plus stored tables and discounts (for counts 0, 1, 2 and 3+) for each n-gram order, lowest first."""

    vocabulary: Vocabulary
    levels: list[NgramLevel]
    discounts: list[np.ndarray]


def train_kneser_ney(
    texts: DataFrame, order: int = ORDER, tokenizer: Splitter = lower_case_words
) -> KneserNeyModel:
    """Train on a non-null ``text`` column. Tables are written to the shared directory."""
    with scratch_scope(texts.sparkSession) as materialize:
        vocabulary = ngrams.build_vocabulary(texts, tokenizer)
        counts = [store(ngrams.count_ngrams(texts, vocabulary, order), materialize)]
        while len(counts) < order:
            counts.insert(
                0, store(regroup(counts[0], _rekey_by_suffix, ["count"]), materialize)
            )
        levels = [
            NgramLevel(
                c, store(regroup(c, _rekey_by_context, _CONTEXT_MEASURES), materialize)
            )
            for c in counts
        ]
        return KneserNeyModel(
            vocabulary,
            levels,
            [modified_discounts(ngrams.counts_of_counts(c, 4)) for c in counts],
        )


def compute_perplexities(
    texts: DataFrame, model: KneserNeyModel, leave_out: str | None = None
) -> DataFrame:
    """Replace ``text`` with ``n_tokens`` and ``perplexity``. A model trained on empty input always gives perplexity 1.

    ``leave_out`` names a boolean column that selects rows for leave-one-out scoring and must be true only for training
    texts. Each is scored with counts from all other training texts, and the full model's discounts and vocabulary size.
    """
    vocabulary, levels, discounts = model
    uniform_prob = 1 / (vocabulary.n_distinct + 1)

    def score_tokens(evidence: list[Evidence]) -> dict[str, np.ndarray]:
        return {
            "log_probability": np.log(
                compute_token_probabilities(evidence, discounts, uniform_prob)
            )
        }

    def apply_leave_one_out(
        evidence: list[Evidence], tokens: np.ndarray, rows: list[Record]
    ) -> list[Evidence]:
        is_held_out = np.array([bool(leave_out and row[leave_out]) for row in rows])
        return (
            _subtract_own_counts(evidence, tokens, is_held_out)
            if is_held_out.any()
            else evidence
        )

    with scratch_scope(texts.sparkSession) as materialize:
        totals_df = ngrams.sum_over_tokens(
            texts,
            vocabulary,
            levels,
            score_tokens,
            "log_probability double",
            apply_leave_one_out,
        )
        scored_df = totals_df.withColumn(
            "perplexity", exp(-col("log_probability") / col("n_tokens"))
        )
        return materialize(scored_df.drop("log_probability"), "perplexities")


def unknown_perplexity(model: KneserNeyModel) -> float:
    """Return the perplexity of a long text consisting entirely of out-of-vocabulary words."""
    # Unigrams have a single (empty) context, or none if the model was trained on empty input.
    contexts = [
        unpack(row["values"])[:, 0] for row in model.levels[0].contexts.rows.collect()
    ]
    evidence = [dict(zip(_CONTEXT_MEASURES, stats), count=0) for stats in contexts]
    return float(
        1
        / compute_token_probabilities(
            evidence, model.discounts, 1 / (model.vocabulary.n_distinct + 1)
        )
    )


def compute_token_probabilities(
    evidence: Sequence[Evidence], discounts: Sequence[np.ndarray], uniform_prob: float
) -> np.ndarray:
    """Return each token's probability, interpolating from ``uniform_prob`` up through every order."""
    probs = uniform_prob
    for level, discount in zip(evidence, discounts):
        count, total = level["count"], level["total"]
        discounted_mass = (
            discount[1] * level["once"]
            + discount[2] * level["twice"]
            + discount[3] * level["more"]
        )
        interpolated = (
            count - discount.take(count, mode="clip") + discounted_mass * probs
        ) / np.maximum(total, 1)
        probs = np.where(total > 0, interpolated, probs)
    return probs


def modified_discounts(count_freqs: np.ndarray) -> np.ndarray:
    """Estimate the discounts for counts 0, 1, 2 and 3+ from the counts of counts for 0 to 4.

    Sparse or heavily duplicated text can produce a negative estimate. The counts of counts are then replaced with
    their best-fit power law, which keeps every discount between 0 and its count.
    """

    def estimate_discounts(freqs: np.ndarray) -> np.ndarray:
        counts = np.arange(1, 4)
        scale = freqs[0] / (freqs[0] + 2 * freqs[1])
        return np.append(0.0, counts - (counts + 1) * scale * freqs[1:] / freqs[:-1])

    if count_freqs[1:].all() and np.all(
        (discounts := estimate_discounts(count_freqs[1:]))[1:] > 0
    ):
        return discounts
    if len(observed := np.flatnonzero(count_freqs[1:]) + 1) < 2:
        return np.array(FALLBACK_DISCOUNTS)
    return estimate_discounts(
        np.arange(1, 5)
        ** np.polyfit(np.log(observed), np.log(count_freqs[observed]), 1)[0]
    )


def _subtract_own_counts(
    evidence: list[Evidence], tokens: np.ndarray, is_held_out: np.ndarray
) -> list[Evidence]:
    """Subtract each held-out text's own training contribution from its n-gram and context statistics."""
    text_ids = np.cumsum(tokens == END) - (tokens == END)

    def factorize_by_text(keys: np.ndarray) -> np.ndarray:
        return pd.factorize(hash_columns([text_ids, *keys], len(tokens)))[0]

    def sum_by_group(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(group_ids, values).astype(np.int64)[group_ids]

    keys, contributions, adjusted = (
        ngrams.ngrams_ending_at(tokens, len(evidence)),
        is_held_out[text_ids],
        [],
    )
    for level in reversed(evidence):
        ngram_ids, context_ids = factorize_by_text(keys), factorize_by_text(keys[:-1])
        # IDs are assigned in order of appearance, so an n-gram's first occurrence raises the running maximum.
        is_first = is_run_start(np.maximum.accumulate(ngram_ids))
        count = level["count"]
        remaining = level["count"] - sum_by_group(ngram_ids, contributions)
        deltas = is_first * (
            np.array(_rekey_by_context(keys, count)[1])
            - np.array(_rekey_by_context(keys, remaining)[1])
        )
        stats = {
            name: level[name] - sum_by_group(context_ids, delta)
            for name, delta in zip(_CONTEXT_MEASURES, deltas)
        }
        adjusted.insert(0, stats | {"count": remaining})
        if len(keys := keys[1:]):
            contributions = is_first * np.where(
                keys[0] == START, count - remaining, (count > 0) & (remaining == 0)
            )
    return adjusted


def _rekey_by_suffix(
    keys: np.ndarray, count: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Emit a continuation count of 1 per suffix. Text-initial suffixes have no preceding word and keep the raw count."""
    return keys[1:], [np.where(keys[1] == START, count, 1)]


def _rekey_by_context(
    keys: np.ndarray, count: np.ndarray
) -> tuple[np.ndarray, list[np.ndarray]]:
    return keys[:-1], [count, count == 1, count == 2, count > 2]
