"""An interpolated modified Kneser-Ney language model (Chen and Goodman 1998) with sharded n-gram counts.

Each document is one sequence of unnormalized words, padded with `order - 1` start tokens and one end token. Words
are identified by 32-bit hashes, so there is no vocabulary to build or broadcast. No n-gram is pruned.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm import exchange
from tickertone.llm.exchange import pack, pack_counts, unpack, unpack_counts
from tickertone.llm.scratch import ScratchSpace
from tickertone.llm.words import (
    lengths_to_bounds,
    iter_chunks,
    pair_hashes,
    concat_ranges,
    run_bounds,
    mix64,
    split_words,
)

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small or too regular to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_START, _END, _FIRST_WORD = 1, 2, 3

# With a million n-grams per shard, 48-bit fingerprints give one false positive per 300 million lookups.
_KEY_BYTES = 6

# An n-gram's own count, the total count of its one-word extensions, and the number of extensions with a count of
# 1, 2 and 3+. Lower orders use continuation counts: the number of distinct preceding words.
_STATISTICS = ("count", "total", "once", "twice", "often")

_STATISTIC_FIELDS = ", ".join(f"{name} binary" for name in _STATISTICS)
_NGRAMS_SCHEMA = f"shard int, words binary, {_STATISTIC_FIELDS}"
_COUNTS_SCHEMA = (
    f"{_NGRAMS_SCHEMA}, n int, count_sum bigint, n_grams bigint, spectrum array<bigint>"
)
_BLOCKS_SCHEMA = "doc_ids binary, lengths binary, vocabulary binary, codes binary"


@dataclass(frozen=True)
class SmoothingParams:
    """Parameters needed by every task: discounts by order and count, and the empty-context statistics."""

    discounts: np.ndarray
    root: np.ndarray

    def interpolate(
        self,
        n: int,
        count: np.ndarray,
        context: np.ndarray,
        lower_prob: np.ndarray | float,
    ) -> np.ndarray:
        """Compute order-`n` probabilities from n-gram counts, context statistics and lower-order probabilities."""
        discounts = self.discounts[n - 1]
        total = context[0]
        mass = (
            count
            - discounts[np.minimum(count, 3)]
            + (discounts[1:] @ context[1:]) * lower_prob
        )
        return np.where(total > 0, mass / np.maximum(total, 1), lower_prob)

    @property
    def uniform(self) -> float:
        """The base probability, uniform over the vocabulary plus one out-of-vocabulary token."""
        return 1 / (self.root[1:].sum() + 1)


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. Its counts are only available while the scratch space used for training is open."""

    counts: DataFrame
    smoothing: SmoothingParams
    order: int
    n_shards: int

    @classmethod
    def train(
        cls, scratch: ScratchSpace, texts: DataFrame, order: int, n_shards: int
    ) -> LanguageModel:
        """Count all n-grams in the `text` column, using one shuffle per order, from highest to lowest."""

        def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for chunk in iter_chunks(batches):
                tokens, target_idx = _build_token_stream(
                    *_dictionary_encode(chunk["text"]), order
                )
                statistics = np.zeros((len(_STATISTICS), len(target_idx)), np.uint8)
                statistics[0] = 1
                yield _aggregate_ngrams(
                    tokens[target_idx[:, None] + np.arange(1 - order, 1)],
                    statistics,
                    n_shards,
                )

        highest_order = _merge_counts(
            texts.select("text").mapInArrow(count_ngrams, _NGRAMS_SCHEMA),
            order,
            n_shards,
        )
        counts = scratch.store_by(
            highest_order, "shard", exchange.estimate_bucket_count(texts, n_shards)
        )
        for n in range(order, 1, -1):
            lower_order = _derive_lower_order_counts(
                counts.where(F.col("n") == n), n, n_shards
            )
            counts = scratch.append(counts, _merge_counts(lower_order, n - 1, n_shards))
        return cls(counts, _estimate_smoothing(counts, order), order, n_shards)

    def perplexities(self, scratch: ScratchSpace, texts: DataFrame) -> DataFrame:
        """Return (doc_id, n_words, perplexity) for each (doc_id, text) row.

        Perplexity is null for texts with no words. Persist the result to use it after the scratch space closes.
        The distinct n-grams in each block of texts are joined to the count shards. Neither the blocks nor the
        counts are shuffled.
        """
        order = self.order
        n_shards = self.n_shards
        smoothing = self.smoothing

        def build_lookup_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in exchange.iter_rows(batches):
                keys = np.sort(
                    _hash_ngrams_by_order(_read_block(block, order)[0], order),
                    axis=None,
                )
                yield exchange.build_requests(
                    block, keys[run_bounds(keys)[:-1]], n_shards, _KEY_BYTES
                )

        def score(block: pa.Table, responses: pa.Table) -> pa.Table:
            return _score_block(block, responses, smoothing, order)

        encoded = texts.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
            _encode_blocks, _BLOCKS_SCHEMA
        )
        blocks = exchange.store_blocks(scratch, encoded, n_shards)
        requests = blocks.mapInArrow(
            build_lookup_requests, "shard int, fingerprints binary, block bigint"
        )
        by_shard = self.counts.groupBy("shard").cogroup(requests.groupBy("shard"))
        responses = by_shard.applyInArrow(
            _look_up, f"block bigint, shard int, found binary, {_STATISTIC_FIELDS}"
        )
        by_block = blocks.groupBy("block").cogroup(responses.groupBy("block"))
        return by_block.applyInArrow(
            score, "doc_id bigint, n_words bigint, perplexity double"
        )


def _dictionary_encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the word count of each text, the ids of the distinct words, and each word's index into those ids."""
    words = split_words(texts)
    ids = np.maximum(words.vocabulary_hashes() >> 32, _FIRST_WORD).astype(np.uint32)
    return np.diff(words.bounds), ids, words.codes


def _build_token_stream(
    lengths: np.ndarray, ids: np.ndarray, codes: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the padded, concatenated texts and the indices of the prediction targets (words and end tokens)."""
    bounds = lengths_to_bounds(lengths + order)
    tokens = np.full(bounds[-1], _START, np.uint32)
    tokens[concat_ranges(bounds[:-1] + order - 1, lengths)] = ids[codes]
    tokens[bounds[1:] - 1] = _END
    return tokens, np.flatnonzero(tokens != _START)


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Hash each row of word ids."""
    keys = mix64(ngrams[:, 0].astype(np.uint64))
    for column in ngrams.T[1:]:
        keys = pair_hashes(keys, column)
    return keys


def _hash_ngrams_by_order(tokens: np.ndarray, order: int) -> np.ndarray:
    """Hash the n-grams ending at each position, as in `_hash_ngrams`. Row `n - 1` holds the order-`n` hashes."""
    keys = [mix64(tokens.astype(np.uint64))]
    while len(keys) < order:
        keys.append(pair_hashes(np.roll(keys[-1], 1), tokens))
    return np.stack(keys)


def _aggregate_ngrams(
    ngrams: np.ndarray, statistics: Iterable[np.ndarray], n_shards: int
) -> pa.RecordBatch:
    """Sum the statistics of each distinct n-gram and pack the results into one row per shard."""
    keys = _hash_ngrams(ngrams)
    sort_idx = np.argsort(keys)
    runs = run_bounds(keys.take(sort_idx))
    first_idx = sort_idx.take(runs[:-1])
    shards, bounds = exchange.partition_by_shard(keys.take(first_idx), n_shards)

    def sum_by_key(values: np.ndarray) -> np.ndarray:
        return (
            np.diff(lengths_to_bounds(values.take(sort_idx)).take(runs))
            if values.any()
            else values[: len(first_idx)]
        )

    columns = {
        name: pack_counts(sum_by_key(values), bounds)
        for name, values in zip(_STATISTICS, statistics)
    }
    return pa.record_batch(
        {
            "shard": shards,
            "words": pack(ngrams.take(first_idx, axis=0), bounds),
            **columns,
        }
    )


def _merge_counts(partial_counts: DataFrame, n: int, n_shards: int) -> DataFrame:
    """Merge each shard's partial n-gram counts and compute the counts of counts for 1 to 4."""

    def merge_shard(shard: pa.Table) -> pa.Table:
        statistics = (unpack_counts(shard[name]) for name in _STATISTICS)
        merged = _aggregate_ngrams(
            unpack(shard["words"], np.uint32).reshape(-1, n), statistics, n_shards
        )
        counts = unpack_counts(merged["count"]).astype(np.int64)
        summary = {
            "n": pa.array([n], pa.int32()),
            "count_sum": [counts.sum()],
            "n_grams": [np.count_nonzero(counts)],
            "spectrum": [np.bincount(np.minimum(counts, 5), minlength=6)[1:5]],
        }
        return pa.table(dict(zip(merged.column_names, merged.columns)) | summary)

    # Set the partition count explicitly: the counts compress so well that Spark underestimates the shard sizes.
    partitioned = partial_counts.repartition(
        exchange.estimate_bucket_count(partial_counts, n_shards), "shard"
    )
    return partitioned.groupBy("shard").applyInArrow(merge_shard, _COUNTS_SCHEMA)


def _derive_lower_order_counts(counts: DataFrame, n: int, n_shards: int) -> DataFrame:
    """Derive order `n - 1`: each n-gram adds to its suffix's continuation count and its prefix's context statistics."""

    def emit_lower_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in exchange.iter_rows(batches):
            ngrams, count = unpack(shard["words"], np.uint32).reshape(
                -1, n
            ), unpack_counts(shard["count"])
            # N-grams made up only of start tokens serve as contexts but are never counted.
            ngrams, count = ngrams.compress(count > 0, axis=0), count[count > 0]
            suffix_counts = np.repeat([True, False], len(ngrams))
            prefix_stats = (
                np.pad(values, (len(ngrams), 0))
                for values in (count, count == 1, count == 2, count > 2)
            )
            yield _aggregate_ngrams(
                np.concatenate([ngrams[:, 1:], ngrams[:, :-1]]),
                [suffix_counts, *prefix_stats],
                n_shards,
            )

    return counts.select("words", "count").mapInArrow(emit_lower_order, _NGRAMS_SCHEMA)


def _estimate_smoothing(counts: DataFrame, order: int) -> SmoothingParams:
    discounts = np.tile([0, *FALLBACK_DISCOUNTS], (order, 1))
    root = np.zeros(4)
    sums = (
        F.sum(column)
        for column in (
            "count_sum",
            "n_grams",
            *(F.col("spectrum")[i] for i in range(4)),
        )
    )
    for n, count_sum, n_grams, *spectrum in counts.groupBy("n").agg(*sums).collect():
        if n == 1:
            root[:] = count_sum, *spectrum[:2], n_grams - sum(spectrum[:2])
        if all(spectrum):
            scale = spectrum[0] / (spectrum[0] + 2 * spectrum[1])
            estimates = [
                count - (count + 1) * scale * spectrum[count] / spectrum[count - 1]
                for count in (1, 2, 3)
            ]
            if min(estimates) > 0:
                discounts[n - 1, 1:] = estimates
    return SmoothingParams(discounts, root)


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        arrays = chunk["doc_id"].to_numpy(), *_dictionary_encode(chunk["text"])
        yield pa.record_batch(
            [pack(values) for values in arrays],
            ["doc_ids", "lengths", "vocabulary", "codes"],
        )


def _read_block(
    block: pa.Table | pa.RecordBatch, order: int
) -> tuple[np.ndarray, np.ndarray]:
    ids = unpack(block["vocabulary"], np.uint32)
    codes = unpack(block["codes"], np.int32)
    return _build_token_stream(unpack(block["lengths"]), ids, codes, order)


def _look_up(shard: pa.Table, questions: pa.Table) -> pa.Table:
    """Look up the requested n-grams in a shard, returning a `found` mask and the statistics of the matches."""
    by_order = zip(shard["n"].to_pylist(), shard["words"].to_pylist())
    keys = [
        _hash_ngrams(np.frombuffer(words, np.uint32).reshape(-1, n))
        for n, words in by_order
    ]
    stored = exchange.fingerprints(
        np.concatenate([np.empty(0, np.uint64), *keys]), _KEY_BYTES
    )
    requested, bounds = exchange.unpack_requests(questions, _KEY_BYTES)
    codes, distinct = pd.factorize(np.concatenate([stored, requested]))
    entry_by_code = np.full(len(distinct), -1)
    entry_by_code[codes[: len(stored)]] = np.arange(len(stored))
    entry_idx = entry_by_code[codes[len(stored) :]]
    found = entry_idx >= 0
    entry_idx, found_bounds = entry_idx[found], lengths_to_bounds(found)[bounds]
    statistics = {
        name: pack_counts(unpack_counts(shard[name])[entry_idx], found_bounds)
        for name in _STATISTICS
    }
    return exchange.build_responses(questions, found=pack(found, bounds), **statistics)


def _score_block(
    block: pa.Table, responses: pa.Table, smoothing: SmoothingParams, order: int
) -> pa.Table:
    tokens, target_idx = _read_block(block, order)
    _, key_idx = np.unique(_hash_ngrams_by_order(tokens, order), return_inverse=True)
    responses = responses.sort_by("shard")
    found = unpack(responses["found"], np.bool_)
    # Entry 0 holds all-zero statistics for unseen n-grams.
    entry_idx = (np.cumsum(found) * found)[key_idx].reshape(order, -1)
    statistics = np.array(
        [np.insert(unpack_counts(responses[name]), 0, 0) for name in _STATISTICS],
        np.int64,
    )

    probabilities = smoothing.uniform
    for n in range(1, order + 1):
        context = (
            statistics[1:].take(entry_idx[n - 2, target_idx - 1], axis=1)
            if n > 1
            else smoothing.root
        )
        probabilities = smoothing.interpolate(
            n, statistics[0, entry_idx[n - 1, target_idx]], context, probabilities
        )
    lengths = unpack(block["lengths"])
    neg_log_likelihood = -np.add.reduceat(
        np.log(probabilities), lengths_to_bounds(lengths + 1)[:-1]
    )
    perplexities = pa.array(
        np.exp(neg_log_likelihood / (lengths + 1)), mask=lengths == 0
    )
    return pa.table(
        {
            "doc_id": unpack(block["doc_ids"]),
            "n_words": lengths,
            "perplexity": perplexities,
        }
    )
