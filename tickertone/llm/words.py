"""Executor-side helpers that split text into words and hash them, in chunks of a few megabytes."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 5 << 20

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class EncodedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts. Text `i` is `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def vocabulary_hashes(self) -> np.ndarray:
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return pd.util.hash_array(word_bytes, categorize=False)


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace. Null text produces no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    bounds = word_lists.offsets.to_numpy().astype(np.int64)
    empty_indices = np.flatnonzero(codes == encoded.dictionary.index("").as_py())
    return EncodedWords(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        bounds - np.searchsorted(empty_indices, bounds),
    )


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about `CHUNK_BYTES` of `text`."""
    for batch in batches:
        if batch.num_rows:
            sizes = (
                pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
                + 1
            )
            starts = lengths_to_bounds(sizes)[:-1]
            total = sizes.sum()
            chunk_ids = starts * (total // CHUNK_BYTES + 1) // total
            for start, end in pairwise(run_bounds(chunk_ids)):
                yield batch.slice(start, end - start)
    release_memory()


def release_memory() -> None:
    """Return freed memory to the OS. Python workers outlive their tasks and would otherwise retain it while idle."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the total length."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def pair_hashes(first: np.ndarray, second: np.ndarray | np.uint64) -> np.ndarray:
    """Hash each ordered (first, second) pair."""
    return mix64(first * _HASH_MULTIPLIER + second)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every full sliding window of `width` consecutive words."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = pair_hashes(hashes[:-step], hashes[step:])
        current_width += step
    return hashes
