"""Joins on per-word hashes of a corpus that shuffle a few bytes per hash instead of a full row.

A *block* is a single row holding a few megabytes of documents as arrays. It deduplicates its 64-bit keys and sends
each *shard* (a key range) one request row with the keys in that range. The shard responds with values in the same
order, so responses need neither keys nor positions. A hot key costs only one entry per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm.scratch import ScratchSpace
from tickertone.llm.words import lengths_to_bounds, release_memory, run_bounds
from tickertone.session import get_shuffle_partitions

SHARD_KEYS = 750_000


def estimate_shard_count(n_keys: int) -> int:
    """Return the number of shards needed for `n_keys` keys so that each shard fits in task memory."""
    return n_keys // SHARD_KEYS + 1


def estimate_bucket_count(df: DataFrame, n_shards: int) -> int:
    """Return the number of buckets for `n_shards` shards, capped at the shuffle partition count."""
    return min(n_shards, get_shuffle_partitions(df.sparkSession))


def store_blocks(
    scratch: ScratchSpace, blocks_df: DataFrame, n_shards: int
) -> DataFrame:
    """Assign block ids and materialize the blocks, bucketed by id.

    Retried tasks then read the same blocks, and only the responses need to be shuffled.
    """
    indexed_df = blocks_df.withColumn("block", F.monotonically_increasing_id())
    return scratch.store_by(
        indexed_df, "block", estimate_bucket_count(blocks_df, n_shards)
    )


def pack(values: np.ndarray, bounds: np.ndarray | None = None) -> pa.Array:
    """Pack `values` into one binary cell per slice defined by `bounds`, or a single cell if `bounds` is None."""
    values = np.ascontiguousarray(values)
    bounds = np.array([0, len(values)]) if bounds is None else bounds
    offsets = bounds.astype(np.int64) * values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(values.reshape(-1).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def unpack(cells: pa.Array | pa.ChunkedArray, dtype: type = np.int64) -> np.ndarray:
    """Unpack binary cells into a single array, preserving order."""
    return np.frombuffer(b"".join(cells.to_pylist()), dtype)


def pack_counts(counts: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack non-negative, typically small counts using the narrowest dtype. A cell's first byte is the item size."""
    downcast_counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))
    return pc.binary_join_element_wise(
        bytes([downcast_counts.itemsize]), pack(downcast_counts, bounds), b""
    )


def unpack_counts(cells: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unpack counts using the widest dtype among the cells. Upcast before summing to avoid overflow."""
    counts = (
        np.frombuffer(cell, f"<u{cell[0]}", offset=1) for cell in cells.to_pylist()
    )
    return np.concatenate([np.empty(0, np.uint8), *counts])


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield from (
        batch.slice(row_index, 1)
        for batch in batches
        for row_index in range(batch.num_rows)
    )
    release_memory()


def partition_by_shard(
    keys: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Range-partition the sorted `keys`, returning the non-empty shard ids and their slice bounds."""
    shards = ((keys >> 32) * np.uint64(n_shards) >> 32).astype(np.int32)
    bounds = run_bounds(shards)
    return shards[bounds[:-1]], bounds


def build_requests(
    block: pa.RecordBatch,
    keys: np.ndarray,
    n_shards: int,
    key_bytes: int,
    **values: np.ndarray,
) -> pa.RecordBatch:
    """Build a block's requests: (shard, fingerprints, values..., block). Only the low `key_bytes` of a key are sent."""
    shards, bounds = partition_by_shard(keys, n_shards)
    columns = {
        "fingerprints": keys.view(np.uint8).reshape(-1, 8)[:, :key_bytes],
        **values,
    }
    cells = {name: pack(column, bounds) for name, column in columns.items()}
    return pa.record_batch(
        {"shard": shards, **cells, "block": pa.repeat(block["block"][0], len(shards))}
    )


def unpack_requests(
    requests: pa.Table, key_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprints in a shard's requests and the slice bounds for each block."""
    fingerprint_bytes = unpack(requests["fingerprints"], np.uint8).reshape(
        -1, key_bytes
    )
    padded_bytes = np.zeros((len(fingerprint_bytes), 8), np.uint8)
    padded_bytes[:, :key_bytes] = fingerprint_bytes
    lengths = pc.binary_length(requests["fingerprints"]).to_numpy() // key_bytes
    return padded_bytes.view(np.uint64).reshape(-1), lengths_to_bounds(lengths)


def fingerprints(keys: np.ndarray, key_bytes: int) -> np.ndarray:
    """Truncate keys to their low `key_bytes` bytes, matching the output of `unpack_requests`."""
    return keys & np.uint64((1 << 8 * key_bytes) - 1)


def build_responses(requests: pa.Table, **cells: pa.Array) -> pa.Table:
    """Build a shard's responses: (block, shard, cells...), one row per request."""
    return pa.table({"block": requests["block"], "shard": requests["shard"], **cells})


def unpack_responses(
    responses: pa.Table, column: str, dtype: type = np.int64
) -> np.ndarray:
    """Unpack `column` from a block's responses, in the order of the block's sorted keys."""
    return unpack(responses[column].take(pc.sort_indices(responses["shard"])), dtype)


def min_max_by_group(
    group_ids: np.ndarray, n_groups: int, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum of `values` for each group."""
    limits = np.iinfo(np.int64)
    min_values = np.full(n_groups, limits.max)
    max_values = np.full(n_groups, limits.min)
    np.minimum.at(min_values, group_ids, values)
    np.maximum.at(max_values, group_ids, values)
    return min_values, max_values
