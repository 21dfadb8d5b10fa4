"""Sliding-window string kernel scoring across word boundaries.

A *window* is a concatenation of consecutive words that fits within the kernel's maximum input length. Longer words are
split into single-character tokens, so windows can start and end anywhere inside them. Every individual word is scored.
Multi-word windows are scored only if they pass a much cheaper prefilter on their prefix score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from billherald.llm.batches import as_list_array, as_numpy, lengths_to_offsets
from billherald.llm.kernel_svm import KernelSvmModel
from billherald.llm.string_kernel import (
    MAX_CHARACTERS,
    compute_prefix_contributions,
    to_symbols,
    add_boundary_markers,
)
from billherald.llm.words import TokenizedTexts, split_words, count_remaining_words

PREFIX_CHARACTERS = 5
# Target false positive rate of the prefix filter on clean text.
SUSPICIOUS_FRACTION = 0.01
# Margin penalty for multi-word windows, since a text has far more of them than single words.
JOINING_COST = 0.6


class LetterWindows:
    """Sliding windows over a batch of texts, with their lowercase ``words`` and the vocabulary's kernel ``symbols``."""

    def __init__(self, texts: pa.Array):
        self.words = _tokenize_for_kernel(texts)
        self.symbols = to_symbols(as_numpy(self.words.vocabulary))
        lengths = as_numpy(pc.utf8_length(self.words.vocabulary))
        letters = self.symbols[:, 1:-1][np.arange(MAX_CHARACTERS) < lengths[:, None]]
        stream, self._text_starts = self.words.expand(
            as_list_array(letters, lengths_to_offsets(lengths))
        )
        self._letters_from = sliding_window_view(
            np.pad(stream, (0, MAX_CHARACTERS)), MAX_CHARACTERS
        )
        self._starts = lengths_to_offsets(lengths[self.words.places])

    def least_opening(self, model: KernelSvmModel, is_clean: np.ndarray) -> float:
        """Calibrate the prefix score threshold, given a mask of the words that belong to clean texts."""
        return float(
            np.quantile(self._openings(model)[is_clean], 1 - SUSPICIOUS_FRACTION)
        )

    def best(
        self, model: KernelSvmModel, prefix_threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the margin and word count of the highest-scoring window starting at each word."""
        margins = model.worst_forms(self.symbols)[1][self.words.places]
        n_words = np.ones(len(margins), np.int8)
        n_remaining = count_remaining_words(self.words.offsets)
        start_indices = np.flatnonzero(self._openings(model) > prefix_threshold)
        for size in range(2, MAX_CHARACTERS + 1):
            start_indices = start_indices[n_remaining[start_indices] >= size]
            lengths = self._starts[start_indices + size] - self._starts[start_indices]
            start_indices = start_indices[lengths <= MAX_CHARACTERS]
            lengths = lengths[lengths <= MAX_CHARACTERS]
            scores = (
                model.margins(
                    add_boundary_markers(
                        self._cut(self._starts[start_indices], lengths)
                    )
                )
                - JOINING_COST
            )
            is_higher = scores > margins[start_indices]
            margins[start_indices[is_higher]], n_words[start_indices[is_higher]] = (
                scores[is_higher],
                size,
            )
        return margins, n_words

    def spell(self, start_index: int, n_words: int) -> str:
        return "".join(
            self.words.vocabulary.take(
                self.words.places[start_index:][:n_words]
            ).to_pylist()
        )

    def _openings(self, model: KernelSvmModel) -> np.ndarray:
        starts = self._starts[:-1]
        text_ends = self._text_starts[1:].repeat(np.diff(self.words.offsets))
        return compute_prefix_contributions(
            self._cut(starts, text_ends - starts, PREFIX_CHARACTERS),
            model.folded_landmarks,
        )

    def _cut(
        self, starts: np.ndarray, lengths: np.ndarray, width: int = MAX_CHARACTERS
    ) -> np.ndarray:
        return self._letters_from[starts, :width] * (
            np.arange(width) < lengths[:, None]
        )


def _tokenize_for_kernel(texts: pa.Array) -> TokenizedTexts:
    """Tokenize, lowercase and strip non-alphanumerics. Words too long for the kernel are split into characters."""
    tokenized = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(tokenized.vocabulary), r"[^\pL\pN]+", ""
    )
    is_too_long = pc.greater(pc.utf8_length(normalized), MAX_CHARACTERS)
    spaced_chars = pa.array(
        map(" ".join, as_numpy(normalized.filter(is_too_long))), texts.type
    )
    return tokenized.respelled(
        pc.replace_with_mask(normalized, is_too_long, spaced_chars)
    )
