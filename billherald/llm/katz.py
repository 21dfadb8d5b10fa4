"""Text scoring with a backoff n-gram model (Katz, "Estimation of Probabilities from Sparse Data", 1987).

The probability of an observed n-gram is its Good-Turing discounted count divided by its context's total count. The
discounted mass is redistributed to words unseen in that context, in proportion to their lower-order probabilities.
Backoff weights are computed from those same probabilities, so each context's distribution sums to one. Unigrams back
off to a spelling model, which distributes their discounted mass over all out-of-vocabulary (OOV) words.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from billherald.llm import ngrams
from billherald.llm.batches import Record
from billherald.llm.documents import select_texts
from billherald.llm.ngrams import Evidence, NgramLevel, Vocabulary
from billherald.llm.shards import (
    SHARD_CHUNK_SCHEMA,
    ShardedTable,
    regroup,
    scatter,
    store,
    sum_by_key,
    unpack,
)
from billherald.llm.spelling import train_spelling
from billherald.llm.words import lower_case_words
from billherald.session import scratch_scope

ORDER = 2
# Counts above this threshold are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5
# Additive smoothing constant for the unigram baseline.
BASELINE_PSEUDOCOUNT = 0.1

_CONTEXT_MEASURES = ("total", "backoff")


class KatzModel(NamedTuple):
    """A vocabulary plus stored tables and discounts (indexed by count) for each n-gram order, lowest first."""

    vocabulary: Vocabulary
    levels: list[NgramLevel]
    discounts: list[np.ndarray]


def train_katz(
    documents: DataFrame,
    order: int = ORDER,
    max_short_codes: int = ngrams.MAX_SHORT_CODES,
) -> KatzModel:
    """Train on all words of all documents, splitting on ASCII whitespace and lowercasing ASCII letters.

    Null or empty text contributes one end token, and rows are not deduplicated. A model trained on empty input has an
    empty vocabulary and assigns probability 1 to every text. Tables are written to the shared directory, partitioned
    by shard.
    """
    texts_df = select_texts(documents)
    with scratch_scope(documents.sparkSession) as materialize:
        vocabulary = ngrams.build_vocabulary(
            texts_df, lower_case_words, max_short_codes, train_spelling(texts_df)
        )
        counts = [store(ngrams.count_ngrams(texts_df, vocabulary, order), materialize)]
        while len(counts) < order:
            counts.insert(
                0,
                store(
                    regroup(
                        counts[0], lambda keys, count: (keys[1:], [count]), ["count"]
                    ),
                    materialize,
                ),
            )
        discounts = [
            good_turing_discounts(ngrams.counts_of_counts(c, MAX_DISCOUNTED_COUNT + 1))
            for c in counts
        ]
        levels: list[NgramLevel] = []
        for table in counts:
            levels.append(
                NgramLevel(
                    table,
                    store(
                        _compute_backoff_weights(table, levels, discounts), materialize
                    ),
                )
            )
        return KatzModel(vocabulary, levels, discounts)


def score_katz(documents: DataFrame, model: KatzModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` and ``score`` (the text's log10 probability) for each row.

    ``base_score`` is the log10 probability under a unigram baseline with additive smoothing. Null or empty text has
    only the end token. Rows with null or duplicate IDs are scored normally.

    Texts are never truncated, extra columns are ignored, and empty input produces an empty result.
    """
    vocabulary, levels, discounts = model
    baseline_total = vocabulary.n_tokens + BASELINE_PSEUDOCOUNT * (
        vocabulary.n_distinct + 1
    )

    def score_tokens(evidence: list[Evidence]) -> Mapping[str, np.ndarray]:
        count = evidence[0]["count"]
        is_oov = (count == 0) & (vocabulary.n_tokens > 0)
        return {
            "n_known": (count > 0).astype(np.int64),
            "base_score": np.log10((count + BASELINE_PSEUDOCOUNT) / baseline_total),
            "score": np.log10(compute_token_probabilities(evidence, discounts))
            + np.where(is_oov, evidence[0]["spelled"], 0.0),
        }

    with scratch_scope(documents.sparkSession) as materialize:
        schema = "n_known long, base_score double, score double"
        return materialize(
            ngrams.sum_over_tokens(
                select_texts(documents), vocabulary, levels, score_tokens, schema
            ),
            "katz-scores",
        )


def compute_token_probabilities(
    evidence: Sequence[Evidence], discounts: Sequence[np.ndarray]
) -> np.ndarray | float:
    """Return each token's discounted n-gram probability, backing off to the weighted lower order if unseen.

    For an OOV word, this is the combined probability of all OOV words.
    """
    if not evidence:
        return 1.0
    count, total, backoff = (
        evidence[-1][name] for name in ("count", *_CONTEXT_MEASURES)
    )
    seen_prob = (
        count - discounts[len(evidence) - 1].take(count, mode="clip")
    ) / np.maximum(total, 1)
    return np.where(
        count > 0,
        seen_prob,
        np.where(total > 0, backoff, 1.0)
        * compute_token_probabilities(evidence[:-1], discounts),
    )


def good_turing_discounts(count_freqs: np.ndarray) -> np.ndarray:
    """Return the amount to subtract from counts 0, 1, 2, ... given the counts of counts. The last entry is 0.

    Katz scales the Good-Turing estimates so that the total discounted mass equals the singleton mass. Sparse or
    heavily duplicated text can produce estimates that are negative or exceed the count, in which case the discount
    cutoff is lowered until all are valid. If no cutoff works, smoothed counts of counts are used instead.
    The discounts are all zero only when there are no singletons.
    """
    discounts = np.zeros(len(count_freqs))
    for cutoff in range(len(count_freqs) - 2, 1, -1):
        counts = np.arange(1, cutoff + 1)
        if (
            count_freqs[counts].all()
            and (correction := (cutoff + 1) * count_freqs[cutoff + 1] / count_freqs[1])
            < 1
        ):
            candidates = (
                counts - (counts + 1) * count_freqs[counts + 1] / count_freqs[counts]
            ) / (1 - correction)
            if np.all((candidates >= 0) & (candidates < counts)):
                discounts[counts] = candidates
                return discounts
    if count_freqs[1]:
        discounts[1:-1] = _smoothed_discounts(count_freqs)
    return discounts


def _smoothed_discounts(count_freqs: np.ndarray) -> np.ndarray:
    """Compute Simple Good-Turing discounts (Gale and Sampson, 1995), scaled to reserve the singleton mass.

    Under a power law, the relative discount decreases as the count grows. Regardless of the slope, no count is
    therefore discounted to zero, provided singletons are not the only n-grams being discounted.
    """
    counts = np.arange(1, len(count_freqs) - 1)
    observed = np.flatnonzero(count_freqs[1:]) + 1
    if not count_freqs[counts[1:]].any():
        # Leave the singletons a combined count of about 1 to avoid zero probabilities.
        return (counts == 1) * count_freqs[1] / (count_freqs[1] + 1)
    # Average each frequency over the neighbouring zero-frequency counts.
    densities = count_freqs[observed] / np.gradient(np.append(0, observed))[1:]
    slope = np.polyfit(np.log(observed), np.log(densities), 1)[0]
    log_ratios = np.log1p(1 / counts)
    # The adjusted count for r is r * (1 + 1 / r) ** (slope + 1). At a slope of -1, use the limiting proportions.
    proportions = counts * (
        np.expm1((slope + 1) * log_ratios) if slope != -1 else log_ratios
    )
    return proportions * count_freqs[1] / (proportions @ count_freqs[counts])


def _compute_backoff_weights(
    counts: ShardedTable,
    lower_levels: Sequence[NgramLevel],
    discounts: Sequence[np.ndarray],
) -> ShardedTable:
    """Sum counts, discounts and lower-order probabilities by context, then derive the backoff weights."""
    level_discounts = discounts[len(lower_levels)]
    shards = counts.shards

    def rekey_by_context(
        keys: np.ndarray, count: np.ndarray, lower_probability: np.ndarray | float = 0.0
    ):
        return keys[:-1], np.broadcast_arrays(
            count, level_discounts.take(count, mode="clip"), lower_probability
        )

    def scatter_context_stats(
        shard: Record, evidence: list[Evidence]
    ) -> Iterator[Record]:
        keys, (count,) = unpack(shard["keys"]), unpack(shard["values"])
        return scatter(
            *rekey_by_context(
                keys, count, compute_token_probabilities(evidence, discounts)
            ),
            shards,
        )

    if not lower_levels:
        return regroup(counts, rekey_by_context, _CONTEXT_MEASURES, _normalize)
    blocks_df = counts.rows.select(
        col("shard").cast("long").alias("block"), "keys", "values"
    )
    chunks_df = ngrams.join_levels(
        blocks_df,
        lower_levels,
        lambda shard: unpack(shard["keys"])[1:],
        scatter_context_stats,
        SHARD_CHUNK_SCHEMA,
    )
    return sum_by_key(chunks_df, shards, _CONTEXT_MEASURES, _normalize)


def _normalize(
    total: np.ndarray, freed: np.ndarray, lower_probability: np.ndarray
) -> list[np.ndarray]:
    """Return totals and backoff weights. Undiscounted contexts reserve one unseen event to avoid zero probabilities."""
    total = total + (freed == 0)
    freed = np.where(freed == 0, 1.0, freed)
    return [
        total,
        freed / total / np.maximum(1 - lower_probability, np.finfo(float).eps),
    ]
