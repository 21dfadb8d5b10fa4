"""Batch tokenization and 64-bit hashing of words and n-grams."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from billherald.llm.batches import as_list_array, as_numpy, lengths_to_offsets

_LONG_WORD_BYTES = 32


class TokenizedTexts(NamedTuple):
    """The dictionary-encoded words of a batch of texts. Each distinct word is processed once, in ``vocabulary``."""

    vocabulary: pa.Array
    places: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the hash of every word, concatenated in text order."""
        word_bytes = as_numpy(self.vocabulary.cast(pa.binary()))
        return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64).view(
            np.int64
        )[self.places]

    def expand(self, parts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
        """Replace each word with its vocabulary entry's ``parts``; return the flattened values and new text offsets."""
        expanded = parts.take(self.places)
        return (
            as_numpy(expanded.flatten()),
            as_numpy(expanded.offsets).astype(np.int64)[self.offsets],
        )

    def respelled(self, replacements: pa.Array) -> TokenizedTexts:
        """Replace each vocabulary entry with a string of zero or more words and return the retokenized texts."""
        tokenized = split_words(replacements)
        return TokenizedTexts(
            tokenized.vocabulary,
            *self.expand(as_list_array(tokenized.places, tokenized.offsets)),
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize non-null texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = as_numpy(pc.binary_length(tokens)) > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        as_numpy(encoded.indices),
        lengths_to_offsets(is_word)[as_numpy(token_lists.offsets)],
    )


def lower_case_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z, tokenize on ASCII whitespace, and return the word hashes and each text's offset into them."""
    data, starts, lengths, offsets = lower_case_spans(texts)
    return _hash_spans(data, starts, lengths), offsets


def lower_case_spans(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte buffer, word starts, word lengths and text offsets used by :func:`lower_case_words`."""
    delimited = pc.binary_join_element_wise(pc.ascii_lower(texts), "", " ")
    byte_offsets = lengths_to_offsets(as_numpy(pc.binary_length(delimited)))
    data = np.append(
        np.frombuffer(delimited.buffers()[2], np.uint8, byte_offsets[-1]),
        np.full(8, 0x20, np.uint8),
    )
    boundaries = np.flatnonzero(
        np.diff((data == 0x20) | (data - 0x09 <= 0x0D - 0x09), prepend=True)
    )
    return (
        data,
        boundaries[::2],
        boundaries[1::2] - boundaries[::2],
        np.searchsorted(boundaries[::2], byte_offsets),
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash spans in vectorized eight-byte steps, falling back to hashing the few long spans individually."""
    windows = np.ndarray(len(data) - 7, "<i8", data, strides=1)
    hashes = hash_columns([lengths], len(lengths))
    pending = slice(None)
    for offset in range(0, _LONG_WORD_BYTES, 8):
        span_bytes = windows[starts[pending] + offset] << 8 * np.maximum(
            offset + 8 - lengths[pending], 0
        )
        hashes[pending] = hash_columns([hashes[pending] + span_bytes], len(span_bytes))
        pending = np.flatnonzero(lengths > offset + 8)
    for span in pending:
        hashes.view(np.uint64)[span] = xxhash.xxh3_64_intdigest(
            data[starts[span] : starts[span] + lengths[span]]
        )
    return hashes


def hash_columns(
    columns: Iterable[np.ndarray | int], shape: int | tuple[int, ...]
) -> np.ndarray:
    """Hash tuples of 64-bit integers supplied column by column, applying the SplitMix64 finalizer after each."""
    state = np.zeros(shape, np.uint64)
    for column in columns:
        state += np.asarray(column, np.int64).view(np.uint64)
        state += np.uint64(0x9E3779B97F4A7C15)
        state ^= state >> 30
        state *= np.uint64(0xBF58476D1CE4E5B9)
        state ^= state >> 27
        state *= np.uint64(0x94D049BB133111EB)
        state ^= state >> 31
    return state.view(np.int64)


def count_remaining_words(offsets: np.ndarray) -> np.ndarray:
    """Return the number of words from each word (inclusive) to the end of its text."""
    return np.repeat(offsets[1:], np.diff(offsets)) - np.arange(offsets[-1])


def ngram_hashes(hashes: np.ndarray, n_remaining: np.ndarray, size: int) -> np.ndarray:
    """Hash the n-gram of ``size`` words starting at each word, truncated to the ``n_remaining`` words in its text."""
    return hash_columns(
        (
            np.where(n_remaining > step, np.roll(hashes, -step), 0)
            for step in range(size)
        ),
        len(hashes),
    )


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start
