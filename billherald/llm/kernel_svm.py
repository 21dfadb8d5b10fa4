"""A multiple-instance string kernel SVM that learns word-level toxicity from document-level labels.

A clean text has no toxic words, while a toxic text has at least one, its *witness* (Andrews, Tsochantaridis and
Hofmann, "Support Vector Machines for Multiple-Instance Learning", 2002). Training alternates between fitting the SVM,
selecting each toxic text's highest-scoring witness, and mining hard negatives. Initial witnesses, identified from
counts alone, are kept in every iteration so that frequent toxic words do not mask rarer ones. Witnesses are also
augmented with random letter insertions to make the margin robust to obfuscation.

Inserted letters still reduce the kernel similarities of short words. Words that are not confidently clean are therefore
also scored with a few letters deleted, with a penalty per deletion. The highest-scoring deletion variants of clean
words are added to the training set as negatives.

The kernel is approximated with landmark words (Williams and Seeger's Nystroem method, 2001), which reduces each fit to
a linear SVM.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from billherald.llm.batches import lengths_to_offsets, offsets_to_segment_ids
from billherald.llm.string_kernel import (
    LETTERS,
    compute_subsequence_weights,
    kernel_matrix,
    kernel_sums,
)
from billherald.llm.words import hash_columns, is_run_start

LANDMARKS = 384
# The SVM's C parameter: the cost of margin violations relative to L2 regularization.
PENALTY = 10.0
# Maximum deletions per word, margin penalty per deletion, and minimum number of letters that must remain.
DROPPED_LETTERS = 2
DROPPING_COST = 0.3
FEWEST_LETTERS = 4
# Words with a margin at or below this threshold are confidently clean.
CLEAN_MARGIN = -1.0

_TRAINING_ITERATIONS = 5
_CLEAN_WORDS_PER_ITERATION = 1_500
_INITIAL_WITNESSES_PER_TEXT = 5
# Minimum toxic-to-clean count ratio for an initial witness. It must also be within this factor of its text's top ratio.
_INITIAL_WITNESS_RATIO = 4
# Number of augmented samples, letters inserted per sample, and the samples' total weight relative to the witnesses.
_DISGUISES = 600
_INSERTED_LETTERS = 2
_DISGUISE_WEIGHT = 2.0
# Fraction of toxic texts that may be mislabelled. A witness selected from such a text would be a clean word.
_LABEL_NOISE_FRACTION = 0.1
_FRAGMENT_SYMBOLS = 6
_FRAGMENT_CELLS = 1 << 22


class Bags(NamedTuple):
    """Labelled texts as non-empty bags of words. ``places`` holds each word's row index in ``symbols``."""

    symbols: np.ndarray
    places: np.ndarray
    offsets: np.ndarray
    toxic: np.ndarray

    def subset(self, mask: np.ndarray) -> Bags:
        """Return the bags selected by a boolean mask."""
        sizes = np.diff(self.offsets)
        return Bags(
            self.symbols,
            self.places[mask.repeat(sizes)],
            lengths_to_offsets(sizes[mask]),
            self.toxic[mask],
        )

    def word_counts(self) -> np.ndarray:
        """Return the document frequency of each word."""
        pairs = np.sort(
            offsets_to_segment_ids(self.offsets) * len(self.symbols) + self.places
        )
        return np.bincount(
            pairs[is_run_start(pairs)] % len(self.symbols), minlength=len(self.symbols)
        )


class KernelSvmModel(NamedTuple):
    """A word-level decision function: the weighted sum of kernel similarities to the landmarks, plus a bias."""

    folded_landmarks: np.ndarray
    bias: float

    def margins(self, symbols: np.ndarray) -> np.ndarray:
        """Return each word's margin. Positive values indicate toxicity."""
        return kernel_sums(symbols, self.folded_landmarks) + self.bias

    def worst_forms(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greedily delete interior letters and return each word's highest-scoring variant and its penalized margin."""
        variants = symbols.copy()
        margins = self.margins(symbols)
        rows = np.flatnonzero(margins > CLEAN_MARGIN)
        candidates = symbols[rows]
        for n_deleted in range(1, DROPPED_LETTERS + 1):
            candidates, candidate_margins = self._without_a_letter(candidates)
            candidate_margins -= n_deleted * DROPPING_COST
            is_higher = candidate_margins > margins[rows]
            variants[rows[is_higher]], margins[rows[is_higher]] = (
                candidates[is_higher],
                candidate_margins[is_higher],
            )
        return variants, margins

    def _without_a_letter(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's top variant with one interior letter deleted, and its margin (-inf if too short)."""
        n_letters = np.count_nonzero(words, axis=1) - 2
        variants = words.copy()
        margins = np.full(len(words), -np.inf)
        for position in range(2, n_letters.max(initial=0)):
            rows = np.flatnonzero(n_letters > max(position, FEWEST_LETTERS))
            candidates = np.pad(
                np.delete(words[rows], position, axis=1), [(0, 0), (0, 1)]
            )
            candidate_margins = self.margins(candidates)
            is_higher = candidate_margins > margins[rows]
            variants[rows[is_higher]], margins[rows[is_higher]] = (
                candidates[is_higher],
                candidate_margins[is_higher],
            )
        return variants, margins


def fit_svm(bags: Bags, n_landmarks: int = LANDMARKS) -> KernelSvmModel:
    """Train the SVM. ``bags`` must contain both toxic and clean texts."""
    toxic_bags = bags.subset(bags.toxic)
    clean_counts = bags.subset(~bags.toxic).word_counts()
    margins = _compute_initial_witness_scores(
        bags.symbols, toxic_bags.word_counts(), clean_counts
    )
    clean_ids = np.flatnonzero(clean_counts)
    negatives = _top_k_words(clean_ids, clean_counts, _CLEAN_WORDS_PER_ITERATION)
    initial_witnesses = _find_initial_witness_indices(toxic_bags, margins)
    negative_variants = bags.symbols[:0]
    for _ in range(_TRAINING_ITERATIONS):
        witnesses = _find_witness_indices(toxic_bags, margins)
        witness_counts = np.bincount(
            toxic_bags.places[np.union1d(initial_witnesses, witnesses)],
            minlength=len(margins),
        )
        positives = np.flatnonzero(witness_counts)
        landmark_ids = _top_k_words(positives, witness_counts, n_landmarks // 2)
        landmark_ids = np.union1d(
            landmark_ids,
            _top_k_words(negatives, margins, n_landmarks - len(landmark_ids)),
        )
        counts = np.concatenate(
            [
                witness_counts[positives],
                clean_counts[negatives],
                np.ones(len(negative_variants)),
            ]
        )
        weights = PENALTY * np.sqrt(counts)
        weights = np.append(
            [_DISGUISE_WEIGHT * weights[: len(positives)].sum() / _DISGUISES]
            * _DISGUISES,
            weights,
        )
        original_words = bags.symbols[np.append(positives, negatives)]
        examples = np.vstack(
            [
                _sample_obfuscated_words(bags.symbols, witness_counts),
                original_words,
                negative_variants,
            ]
        )
        labels = np.where(
            np.arange(len(examples)) < _DISGUISES + len(positives), 1.0, -1.0
        )
        model = _fit_on_landmarks(examples, labels, weights, bags.symbols[landmark_ids])
        margins = model.margins(bags.symbols)
        negatives = np.union1d(
            negatives, _top_k_words(clean_ids, margins, _CLEAN_WORDS_PER_ITERATION)
        )
        variants, penalized_margins = model.worst_forms(bags.symbols[negatives])
        # Detect deletions by comparing symbols, not margins: floating-point rounding varies between batches.
        is_hard_negative = (variants != bags.symbols[negatives]).any(axis=1) & (
            penalized_margins > CLEAN_MARGIN
        )
        negative_variants = np.unique(
            np.vstack([negative_variants, variants[is_hard_negative]]), axis=0
        )
    return model


def segment_argmax(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index in ``values`` of each segment's first maximum. Segments must be non-empty."""
    max_indices = np.flatnonzero(
        values == np.maximum.reduceat(values, offsets[:-1]).repeat(np.diff(offsets))
    )
    return max_indices[is_run_start(offsets_to_segment_ids(offsets)[max_indices])]


def _find_witness_indices(toxic_bags: Bags, margins: np.ndarray) -> np.ndarray:
    """Return the index of each toxic text's top-scoring word, skipping the lowest-scoring texts as label noise."""
    top_indices = segment_argmax(margins[toxic_bags.places], toxic_bags.offsets)
    top_margins = margins[toxic_bags.places[top_indices]]
    return top_indices[
        top_margins >= np.quantile(top_margins, _LABEL_NOISE_FRACTION, method="lower")
    ]


def _top_k_words(word_ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return word_ids[np.argsort(-scores[word_ids], kind="stable")[:k]]


def _sample_obfuscated_words(symbols: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sample words weighted by count and insert random letters, using a fixed seed for reproducibility."""
    rng = np.random.default_rng(0)
    return insert_random_letters(
        symbols[rng.choice(len(symbols), _DISGUISES, p=counts / counts.sum())], rng
    )


def insert_random_letters(words: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Insert random letters into each encoded word, as long as its row has padding left."""
    columns = np.arange(words.shape[1])
    for _ in range(_INSERTED_LETTERS):
        positions = rng.integers(2, np.maximum(np.count_nonzero(words, axis=1) - 1, 3))[
            :, None
        ]
        letters = rng.choice(LETTERS, positions.shape).astype(words.dtype)
        augmented = np.select(
            [columns < positions, columns == positions],
            [words, letters],
            np.roll(words, 1, axis=1),
        )
        words = np.where(words[:, -1:] == 0, augmented, words)
    return words


def _compute_initial_witness_scores(
    symbols: np.ndarray, toxic_counts: np.ndarray, clean_counts: np.ndarray
) -> np.ndarray:
    """Score each word by the highest smoothed toxic-to-clean count ratio among its hashed character n-grams."""
    lengths = np.count_nonzero(symbols, axis=1)
    ngrams = []
    toxic_freqs = np.zeros(_FRAGMENT_CELLS, np.float32)
    clean_freqs = np.zeros(_FRAGMENT_CELLS, np.float32)
    for start in range(symbols.shape[1] - _FRAGMENT_SYMBOLS + 1):
        word_ids = np.flatnonzero((start == 0) | (lengths >= start + _FRAGMENT_SYMBOLS))
        buckets = (
            hash_columns(
                symbols[word_ids, start : start + _FRAGMENT_SYMBOLS].T, len(word_ids)
            )
            % _FRAGMENT_CELLS
        )
        np.add.at(toxic_freqs, buckets, toxic_counts[word_ids].astype(np.float32))
        np.add.at(clean_freqs, buckets, clean_counts[word_ids].astype(np.float32))
        ngrams.append((word_ids, buckets))
    scores = np.zeros(len(symbols))
    for word_ids, buckets in ngrams:
        scores[word_ids] = np.maximum(
            scores[word_ids], toxic_freqs[buckets] / (clean_freqs[buckets] + 1)
        )
    return scores


def _find_initial_witness_indices(toxic_bags: Bags, scores: np.ndarray) -> np.ndarray:
    """Return the indices of each toxic text's top-scoring distinct words that meet the initial witness threshold."""
    word_ids = toxic_bags.places
    offsets = toxic_bags.offsets
    witnesses = []
    remaining = scores[word_ids]
    thresholds = np.maximum(
        _INITIAL_WITNESS_RATIO,
        remaining[segment_argmax(remaining, offsets)] / _INITIAL_WITNESS_RATIO,
    )
    for _ in range(_INITIAL_WITNESSES_PER_TEXT):
        top_indices = segment_argmax(remaining, offsets)
        witnesses.append(top_indices[remaining[top_indices] >= thresholds])
        remaining[word_ids == word_ids[top_indices].repeat(np.diff(offsets))] = 0
    return np.concatenate(witnesses)


def _fit_on_landmarks(
    symbols: np.ndarray, labels: np.ndarray, weights: np.ndarray, landmarks: np.ndarray
) -> KernelSvmModel:
    """Fit a linear SVM on the Nystroem features ``K(X, L) K(L, L)^(-1/2)``, whose dot products approximate the kernel."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel_matrix(landmarks, landmarks))
    above_tolerance = eigenvalues > 1e-4
    inverse_sqrt = eigenvectors[:, above_tolerance] / np.sqrt(
        eigenvalues[above_tolerance]
    )
    features = np.column_stack(
        [kernel_matrix(symbols, landmarks) @ inverse_sqrt, np.ones(len(symbols))]
    )
    coefs = _minimize_squared_hinge(features * labels[:, None], weights)
    return KernelSvmModel(
        compute_subsequence_weights(landmarks, inverse_sqrt @ coefs[:-1]),
        float(coefs[-1]),
    )


def _minimize_squared_hinge(
    signed_features: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Run primal Newton steps (Chapelle, 2007): solve least squares on the margin violators until that set is stable."""
    violators = np.ones(len(weights), bool)
    for _ in range(30):
        weighted = signed_features[violators].T * weights[violators]
        coefs = np.linalg.solve(
            np.eye(len(weighted)) + weighted @ signed_features[violators],
            weighted.sum(axis=1),
        )
        prev_violators = violators
        violators = signed_features @ coefs < 1
        if np.array_equal(prev_violators, violators):
            break
    return coefs
