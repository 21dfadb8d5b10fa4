"""Compute shingle sets and one-permutation MinHash signatures for batches of texts."""

from __future__ import annotations

from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from billherald.llm.batches import lengths_to_offsets, offsets_to_segment_ids
from billherald.llm.words import (
    hash_columns,
    lower_case_words,
    ngram_hashes,
    is_run_start,
    count_remaining_words,
)


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets.

    A text with fewer than ``shingle_words`` words forms a single shingle.
    """
    hashes, offsets = lower_case_words(texts)
    remaining_words = count_remaining_words(offsets)
    text_indices = offsets_to_segment_ids(offsets)
    is_shingle = (remaining_words >= shingle_words) | is_run_start(text_indices)
    shingles = ngram_hashes(hashes, remaining_words, shingle_words)[is_shingle]
    offsets = lengths_to_offsets(is_shingle)[offsets]
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = is_run_start(shingles) | is_run_start(
        text_indices[is_shingle]
    )
    return (
        shingles[is_first_occurrence],
        lengths_to_offsets(is_first_occurrence)[offsets],
    )


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return a MinHash signature of ``n_bins`` values per set.

    Two signatures match in a bin with probability equal to the Jaccard similarity of their sets.

    The existing shingle hash space is split into equal ranges, and each bin keeps the minimum hash in its range
    (Li, Owen and Zhang, 2012). An empty bin follows a probe sequence shared by all sets and copies the first originally
    non-empty bin (Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing", 2017).
    An empty set has an all-zero signature.
    """
    n_sets = len(offsets) - 1
    bin_indices = offsets_to_segment_ids(offsets) * n_bins + (
        ((shingles >> 32) + (1 << 31)) * n_bins >> 32
    )
    is_bin_min = is_run_start(bin_indices)
    signatures = np.zeros(n_sets * n_bins, np.int64)
    is_filled = np.zeros(n_sets * n_bins, bool)
    signatures[bin_indices[is_bin_min]], is_filled[bin_indices[is_bin_min]] = (
        shingles[is_bin_min],
        True,
    )

    empty_bins = np.flatnonzero(~is_filled & np.repeat(np.diff(offsets) > 0, n_bins))
    for attempt in count():
        if not len(empty_bins):
            return signatures.reshape(n_sets, n_bins)
        probe_offsets = hash_columns(
            [np.arange(n_bins), attempt], n_bins
        ) % n_bins - np.arange(n_bins)
        probed_bins = empty_bins + probe_offsets[empty_bins % n_bins]
        is_hit = is_filled[probed_bins]
        signatures[empty_bins[is_hit]], empty_bins = (
            signatures[probed_bins[is_hit]],
            empty_bins[~is_hit],
        )


def compute_band_buckets(
    shingles: np.ndarray, offsets: np.ndarray, bands: int, bins_per_band: int
) -> np.ndarray:
    """Return one row of LSH buckets per set, hashing each band's index with its slice of the signature."""
    banded_signatures = compute_signatures(
        shingles, offsets, bands * bins_per_band
    ).reshape(-1, bins_per_band, bands)
    return hash_columns(
        [np.arange(bands), *banded_signatures.transpose(1, 0, 2)],
        (len(banded_signatures), bands),
    )
