"""Subsequence kernel for short strings (Lodhi et al., "Text Classification using String Kernels", 2002).

Similarity is based on the three-character subsequences that two strings share. A subsequence need not be contiguous:
its weight is multiplied by ``DECAY`` for each skipped character. Strings get a boundary marker at each end, and the
kernel is normalized so that every string has a self-similarity of 1.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np

DECAY = 0.6
MAX_CHARACTERS = 20

# Symbol 0 is padding, 1 the boundary marker and 2-27 are a-z. Other characters are bucketed into the rest by code point.
_SYMBOLS, _MARK, _FIRST_OTHER = 128, 1, 28
LETTERS = range(_MARK + 1, _FIRST_OTHER)
_MAX_CELLS_PER_CHUNK = 1 << 16


def to_symbols(strings: Sequence[str]) -> np.ndarray:
    """Encode each string of 1 to ``MAX_CHARACTERS`` characters as a row of symbols."""
    code_points = (
        np.array(strings, f"U{MAX_CHARACTERS}")
        .view(np.uint32)
        .reshape(-1, MAX_CHARACTERS)
    )
    alphabet = (
        np.arange(max(ord("z"), code_points.max(initial=0)) + 1)
        % (_SYMBOLS - _FIRST_OTHER)
        + _FIRST_OTHER
    )
    alphabet[0], alphabet[ord("a") : ord("z") + 1] = 0, LETTERS
    return add_boundary_markers(alphabet.astype(np.uint8)[code_points])


def add_boundary_markers(characters: np.ndarray) -> np.ndarray:
    """Add a boundary marker before and after the symbols in each padded row."""
    symbols = np.pad(characters, [(0, 0), (1, 1)])
    symbols[:, 0] = _MARK
    symbols[np.arange(len(symbols)), np.count_nonzero(symbols, axis=1)] = _MARK
    return symbols


def kernel_matrix(symbols: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Compute the similarity of each string to each landmark."""
    landmark_indices, subsequences, weights = _extract_features(landmarks)
    unique_subsequences, rows = np.unique(subsequences, return_inverse=True)
    row_by_subsequence = np.full(_SYMBOLS**3, -1, np.int32)
    row_by_subsequence[unique_subsequences] = np.arange(len(unique_subsequences))
    landmark_weights = np.zeros((len(unique_subsequences), len(landmarks)), np.float32)
    np.add.at(landmark_weights, (rows, landmark_indices), weights)
    matrix = np.empty((len(symbols), len(landmarks)))
    for indices, batch_subsequences, gap_weights, norms in _iter_batches_by_length(
        symbols
    ):
        for index, weight_rows, norm in zip(
            indices, row_by_subsequence[batch_subsequences.T], norms
        ):
            is_shared = weight_rows >= 0
            matrix[index] = (
                gap_weights[is_shared] @ landmark_weights[weight_rows[is_shared]] / norm
            )
    return matrix


def compute_subsequence_weights(
    landmarks: np.ndarray, coefficients: np.ndarray
) -> np.ndarray:
    """Precompute one weight per subsequence, making the cost of :func:`kernel_sums` independent of landmark count."""
    landmark_indices, subsequences, weights = _extract_features(landmarks)
    return np.bincount(
        subsequences, weights * coefficients[landmark_indices], _SYMBOLS**3
    ).astype(np.float32)


def kernel_sums(symbols: np.ndarray, subsequence_weights: np.ndarray) -> np.ndarray:
    """Return each string's coefficient-weighted sum of landmark similarities, using the precomputed weights."""
    sums = np.empty(len(symbols))
    for indices, subsequences, gap_weights, norms in _iter_batches_by_length(symbols):
        sums[indices] = gap_weights @ subsequence_weights.take(subsequences) / norms
    return sums


def compute_prefix_contributions(
    prefixes: np.ndarray, subsequence_weights: np.ndarray
) -> np.ndarray:
    """Return each prefix's contribution to the unnormalized kernel sum. Prefixes are rows of equal length."""
    marked = np.pad(prefixes.T, [(1, 0), (0, 0)], constant_values=_MARK).astype(
        np.int32, order="C"
    )
    sums = np.zeros(len(prefixes), np.float32)
    for first, second in combinations(range(len(marked) - 1), 2):
        pairs = (marked[first] * _SYMBOLS + marked[second]) * _SYMBOLS
        for third in range(second + 1, len(marked)):
            sums += DECAY ** (third - first - 2) * subsequence_weights.take(
                pairs + marked[third]
            )
    return sums


def _extract_features(symbols: np.ndarray) -> list[np.ndarray]:
    """Return the string index, subsequence ID and normalized weight of every subsequence occurrence."""
    batches = [
        (
            indices.repeat(len(gap_weights)),
            subsequences.T.ravel(),
            np.outer(1 / norms, gap_weights).ravel(),
        )
        for indices, subsequences, gap_weights, norms in _iter_batches_by_length(
            symbols
        )
    ]
    return [np.concatenate(column) for column in zip(*batches)]


def _iter_batches_by_length(
    symbols: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield row indices, subsequence IDs (a column per string), gap weights and norms per equal-length batch."""
    lengths = np.count_nonzero(symbols, axis=1)
    for length in np.flatnonzero(np.bincount(lengths)):
        first, second, third = np.array(list(combinations(range(length), 3))).T
        gap_weights = (DECAY ** (third - first - 2)).astype(np.float32)
        rows = np.flatnonzero(lengths == length)
        for indices in np.array_split(
            rows, len(rows) * len(first) // _MAX_CELLS_PER_CHUNK + 1
        ):
            batch = np.ascontiguousarray(symbols[indices, :length].T, np.int32)
            subsequences = (
                (batch * _SYMBOLS**2)[first] + (batch * _SYMBOLS)[second] + batch[third]
            )
            yield indices, subsequences, gap_weights, _compute_norms(batch)


def _compute_norms(symbols: np.ndarray) -> np.ndarray:
    """Return ``sqrt(K(x, x))`` for each column. Each iteration extends the common subsequences by one character."""
    length = len(symbols)
    decay = np.tril(
        DECAY ** (np.arange(length)[:, None] - np.arange(length) - 1.0), -1
    ).astype(np.float32)
    common = matches = (symbols[:, None] == symbols).astype(np.float32)
    for _ in range(2):
        common = matches * (decay @ (decay @ common).reshape(length, -1)).reshape(
            matches.shape
        )
    return np.sqrt(common.sum(axis=(0, 1)))
