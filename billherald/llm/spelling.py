"""A byte-level spelling model that distributes a language model's probability mass over out-of-vocabulary words.

A word's bytes are drawn independently according to their frequencies in the training text, and the word ends with a
fixed probability after each byte. The probabilities of all possible words sum to one.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from billherald.llm.batches import map_batches, lengths_to_offsets
from billherald.llm.words import lower_case_spans

_IS_WORD_BYTE = np.array(
    [not (bytes([byte]).isspace() or bytes([byte]).isupper()) for byte in range(256)]
)
_WORD_END = 256


class SpellingModel(NamedTuple):
    """The log10 probability that a word continues with each byte, and the log10 odds that it ends instead."""

    by_byte: np.ndarray
    ending: float

    def log_chances(self, texts: pa.Array, word_indices: np.ndarray) -> np.ndarray:
        """Return the log10 spelling probabilities of the words at ``word_indices``, indexed across all texts."""
        data, starts, lengths, _ = lower_case_spans(texts)
        offsets = lengths_to_offsets(lengths[word_indices])
        word_bytes = data[
            np.arange(offsets[-1])
            + np.repeat(starts[word_indices] - offsets[:-1], lengths[word_indices])
        ]
        return np.add.reduceat(self.by_byte[word_bytes], offsets[:-1]) + self.ending


def train_spelling(texts: DataFrame) -> SpellingModel:
    """Fit a spelling model from the byte and word counts of the ``text`` column, with add-one smoothing."""

    def count_batch(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        data, starts, _, _ = lower_case_spans(batch["text"])
        return {
            "symbol": np.arange(_WORD_END + 1),
            "count": np.append(np.bincount(data, minlength=256), len(starts)),
        }

    partial_counts = map_batches(
        texts.select("text"), count_batch, "symbol long, count long"
    )
    symbol_counts = dict(partial_counts.groupBy("symbol").sum("count").collect())
    byte_counts = (
        np.array([symbol_counts.get(byte, 0) for byte in range(256)]) + 1
    ) * _IS_WORD_BYTE
    end_prob = (symbol_counts.get(_WORD_END, 0) + 1) / byte_counts.sum()
    return SpellingModel(
        np.log10((1 - end_prob) * np.maximum(byte_counts, 1) / byte_counts.sum()),
        np.log10(end_prob / (1 - end_prob)),
    )
