"""Local alignment of word sequences (Smith and Waterman, 1981)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Per-word match score, mismatch (substitution) penalty and gap (insertion or deletion) penalty.
MATCH, MISMATCH, GAP = 2, 1, 1

_SCORE_SHIFT = 32


class Alignment(NamedTuple):
    """The best alignment score and its word span ``[start, end)`` in the passage."""

    score: int
    start: int
    end: int


def align(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the highest-scoring local alignment of an item and a passage. Ties go to the first one found.

    Only one row of the scoring matrix is stored. Each cell packs its score into the high bits and its start position
    into the low bits, which avoids a traceback. A single cumulative maximum resolves all gaps within a row.
    """
    start_positions = np.arange(len(passage) + 1)
    gap_penalties = start_positions * (GAP << _SCORE_SHIFT)
    row, best = start_positions, Alignment(0, 0, 0)
    for word in item:
        diagonal = row[:-1] + np.where(
            passage == word, MATCH << _SCORE_SHIFT, -MISMATCH << _SCORE_SHIFT
        )
        row = np.maximum(start_positions, row - (GAP << _SCORE_SHIFT))
        row[1:] = np.maximum(row[1:], diagonal)
        row = np.maximum.accumulate(row + gap_penalties) - gap_penalties
        end = int(np.argmax(row >> _SCORE_SHIFT))
        score, start = divmod(int(row[end]), 1 << _SCORE_SHIFT)
        if score > best.score:
            best = Alignment(score, start, end)
    return best
