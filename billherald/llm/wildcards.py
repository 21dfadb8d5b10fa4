"""Multi-pattern glob matching with the Shift-And automaton (Baeza-Yates and Gonnet, 1992)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

import numpy as np

from billherald.llm.batches import lengths_to_offsets

_WORD_BITS = 64
_MAX_STATE_WORDS_PER_CHUNK = 1 << 18


class GlobAutomaton:
    """Glob patterns compiled into one bit vector. ``*`` matches any sequence of characters and ``?`` any single one.

    Each pattern has a start bit followed by one bit per character, which is set while the pattern matches the input
    up to that character. Each step shifts all bits at once and keeps those that allow the current character. A ``*``
    has no bit of its own: it adds a self-loop that lets the preceding bit stay set.
    """

    def __init__(self, patterns: Sequence[str]):
        bits: dict[str, list[int]] = defaultdict(list)
        start_bits, accept_bits, bit = [], [], -1
        for pattern in patterns:
            start_bits.append(bit := bit + 1)
            for character in pattern:
                bit += character != "*"
                bits[character].append(bit)
            accept_bits.append(bit)
        self._words = max(bit, 0) // _WORD_BITS + 1
        self._accept_bits = np.array(accept_bits, np.int64)
        self._start, self._accept, self._stay = map(
            self._mask, (start_bits, accept_bits, bits.pop("*", []))
        )
        any_char_mask = self._mask(bits.pop("?", []))
        # The last entry is the fallback for characters that appear in no pattern.
        self._code_points = np.array([*map(ord, sorted(bits)), 0xFFFFFFFF], np.uint32)
        self._allowed = np.array(
            [
                *(self._mask(bits[c]) | any_char_mask for c in sorted(bits)),
                any_char_mask,
            ]
        )

    def first_matches(self, strings: Sequence[str]) -> np.ndarray:
        """Return the index of the first pattern that fully matches each string, or -1 if none does."""
        chunk_size = max(1, _MAX_STATE_WORDS_PER_CHUNK // self._words)
        matches = np.empty(len(strings), np.int64)
        for start in range(0, len(strings), chunk_size):
            accepted = self._run(strings[start : start + chunk_size]) & self._accept
            word_indices = (accepted != 0).argmax(axis=1)
            bits = accepted[np.arange(len(word_indices)), word_indices]
            lowest_bit = word_indices * _WORD_BITS + np.bitwise_count(
                ~bits & (bits - np.uint64(1))
            )
            matches[start : start + chunk_size] = np.where(
                bits != 0, np.searchsorted(self._accept_bits, lowest_bit), -1
            )
        return matches

    def _run(self, strings: Sequence[str]) -> np.ndarray:
        """Return each string's final state. Strings are sorted longest first and advance in lockstep until they end."""
        code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
        symbols = np.searchsorted(self._code_points, code_points)
        symbols[self._code_points[symbols] != code_points] = -1
        lengths = np.array([len(string) for string in strings])
        order = np.argsort(-lengths)
        starts = lengths_to_offsets(lengths)[order]
        states = np.tile(self._start, (len(strings), 1))
        for position, n_active in enumerate(
            np.searchsorted(-lengths[order], -np.arange(lengths.max()))
        ):
            state = states[:n_active]
            shifted = state << 1
            shifted[:, 1:] |= state[:, :-1] >> (_WORD_BITS - 1)
            state &= self._stay
            state |= shifted & self._allowed[symbols[starts[:n_active] + position]]
        return states[np.argsort(order)]

    def _mask(self, bits: list[int]) -> np.ndarray:
        flags = np.zeros(self._words * _WORD_BITS, bool)
        flags[bits] = True
        return np.packbits(flags, bitorder="little").view("<u8")
