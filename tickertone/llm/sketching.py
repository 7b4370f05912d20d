"""Shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup 2017), computed inside tasks."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickertone.llm.words import (
    lengths_to_bounds,
    pair_hashes,
    concat_ranges,
    mix64,
    split_words,
    window_hashes,
)

_EMPTY_BIN = np.iinfo(np.uint64).max


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as one flat array, along with the per-text bounds.

    ASCII letters are lowercased. A text shorter than `width` words yields one shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    lengths = np.diff(words.bounds)
    padded_bounds = lengths_to_bounds(np.maximum(lengths, width))
    padded_hashes = np.zeros(padded_bounds[-1], np.uint64)
    padded_hashes[concat_ranges(padded_bounds[:-1], lengths)] = (
        words.vocabulary_hashes()[words.codes]
    )
    n_windows = np.maximum(lengths - width + 1, lengths > 0)
    shingles = window_hashes(padded_hashes, width)[
        concat_ranges(padded_bounds[:-1], n_windows)
    ]
    bounds = lengths_to_bounds(n_windows)
    for start, end in pairwise(bounds):
        shingles[start:end].sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[bounds] = True
    return (
        shingles[is_first_occurrence[:-1]],
        lengths_to_bounds(is_first_occurrence)[bounds],
    )


def set_digests(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Compute a 128-bit fingerprint of each shingle set."""
    prefix_sums = np.zeros((len(shingles) + 1, 2), np.uint64)
    prefix_sums[1:, 0], prefix_sums[1:, 1] = shingles.cumsum(), mix64(shingles).cumsum()
    return np.diff(prefix_sums[bounds], axis=0)


def compute_sketches(
    shingles: np.ndarray, bounds: np.ndarray, n_bins: int
) -> np.ndarray:
    """Compute a sketch of `n_bins` values per set. Two sets match in a bin with probability equal to their Jaccard similarity.

    Each round rehashes every shingle into one bin, and a bin keeps the minimum value from the first round that
    hits it. A set is done once all its bins are filled, which takes one or two rounds for large sets. The first
    `n_bins` rounds pick bins at random; the next `n_bins` target one bin each, so even a single shingle fills them all.
    """
    sizes = np.diff(bounds)
    sketches = np.full((len(sizes), n_bins), _EMPTY_BIN)
    pending = np.flatnonzero(sizes)
    for round_index in range(2 * n_bins):
        hashes = pair_hashes(
            shingles[concat_ranges(bounds[pending], sizes[pending])],
            np.uint64(round_index),
        )
        bin_indexes = (
            ((hashes >> 40) * np.uint64(n_bins) >> 24).astype(np.int64)
            if round_index < n_bins
            else round_index - n_bins
        )
        values = np.uint64(round_index << 40) | hashes & np.uint64((1 << 40) - 1)
        np.minimum.at(
            sketches.reshape(-1),
            np.repeat(pending * n_bins, sizes[pending]) + bin_indexes,
            values,
        )
        pending = pending[(sketches[pending] == _EMPTY_BIN).any(axis=1)]
        if not len(pending):
            break
    return sketches


def band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute the LSH keys of each sketch by hashing each band's bins together with the band number."""
    keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for band_row in np.split(sketches, sketches.shape[1] // n_bands, axis=1):
        keys = pair_hashes(keys, band_row)
    return keys
