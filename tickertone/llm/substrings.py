"""Substring deduplication by level-wise doubling of the window width.

A window can only be a duplicate if all its subwindows are, so only short windows are counted across the whole
corpus. Segments made up of duplicate windows are rechecked at twice the width until no candidates remain.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.llm import exchange
from tickertone.llm.corpus import (
    SPANS_TYPE,
    drop_spans,
    deduplicate_by_id,
    total_text_bytes,
)
from tickertone.llm.exchange import pack, unpack
from tickertone.llm.scratch import ScratchSpace
from tickertone.llm.words import (
    lengths_to_bounds,
    iter_chunks,
    concat_ranges,
    run_bounds,
    split_words,
    window_hashes,
)
from tickertone.operators.skew import Lookup
from tickertone.sources.tables import empty_table

_BYTES_PER_WORD = 6

# Match status a shard returns per window: in no other block, in another block, or in an earlier document of another block.
_NOWHERE_ELSE, _ELSEWHERE, _EARLIER = 0, 1, 2

_SEGMENTS_SCHEMA = (
    "doc_ids binary, starts binary, lengths binary, vocabulary binary, codes binary"
)
_MATCHES_SCHEMA = "doc_id bigint, width bigint, start bigint, length bigint"
_LEVEL_SCHEMA = f"block bigint, n_windows bigint, findings array<struct<{_MATCHES_SCHEMA}>>, {_SEGMENTS_SCHEMA}"


def remove_repeated_passages(
    docs_df: DataFrame, min_words: int = 50, max_words: int | None = None
) -> DataFrame:
    """Remove duplicate passages from `text` and add the columns (removed, n_removed, repeat_words).

    A word is removed if it falls in a window of `min_words` words that also occurs in a document with a smaller
    `doc_id`. Matching uses the original input, and repeats within a single document are kept. `removed` lists the
    (start, length) of each removed span in words. Text with no such spans is returned unchanged.

    Doubling continues past `min_words` to measure match length: `repeat_words` is the largest `min_words * 2**k`
    for which the document shares a window with any other, or 0. `max_words` caps this measurement and does not
    affect what is removed. Windows are compared by 64-bit hashes.

    Null text stays null. Rows with a null `doc_id` are dropped, and duplicate IDs keep the text that sorts last.
    Other columns pass through unless their names collide with an output column. Empty input returns no rows.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    docs_df = deduplicate_by_id(docs_df.drop("removed", "n_removed", "repeat_words"))
    with ScratchSpace(docs_df.sparkSession) as scratch:
        matches_df = _find_matches_at_all_levels(
            scratch,
            docs_df.selectExpr("bigint(doc_id) AS doc_id", "text"),
            min_words,
            max_words,
        )
        match_lookup = Lookup.of(
            matches_df.groupBy("doc_id").agg(
                F.expr(
                    "sort_array(collect_list(struct(start, length)) FILTER (WHERE length > 0)) AS removed"
                ),
                F.expr("sum(length) AS n_removed"),
                F.expr("max(width) AS repeat_words"),
            )
        )
    joined_df = match_lookup.join_to(
        docs_df.select("doc_id", F.struct("*").alias("row")), ["doc_id"], "left"
    )
    cleaned_text = F.when(
        F.col("n_removed") > 0, drop_spans("row.text", F.col("removed"))
    ).otherwise(F.col("row.text"))
    return joined_df.withColumn(
        "row", F.col("row").withField("text", cleaned_text)
    ).selectExpr(
        "row.*",
        f"coalesce(removed, CAST(array() AS {SPANS_TYPE})) AS removed",
        "coalesce(n_removed, 0) AS n_removed",
        "coalesce(repeat_words, 0) AS repeat_words",
    )


class _Level(NamedTuple):
    """Window width and shard count for one doubling level."""

    width: int
    min_words: int
    n_shards: int

    @property
    def next_width(self) -> int:
        """Twice the current width, or `min_words` if doubling would skip past it."""
        return (
            self.min_words
            if self.width < self.min_words < 2 * self.width
            else 2 * self.width
        )

    @property
    def key_bytes(self) -> int:
        """Fingerprint size. Four bytes suffice below `min_words`, where a collision only adds a next-level candidate."""
        return 4 if self.width < self.min_words else 8

    @property
    def removes(self) -> bool:
        return self.width == self.min_words


class _CandidateSegments(NamedTuple):
    """Candidate document segments in one block, with their word hashes in a flat array."""

    doc_ids: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    words: np.ndarray

    @classmethod
    def read(cls, block: pa.Table | pa.RecordBatch) -> _CandidateSegments:
        word_hashes = unpack(block["vocabulary"], np.uint64)[
            unpack(block["codes"], np.int32)
        ]
        return cls(
            unpack(block["doc_ids"]),
            unpack(block["starts"]),
            unpack(block["lengths"]),
            word_hashes,
        )

    def cells(self) -> dict[str, pa.Array]:
        codes, vocabulary = pd.factorize(self.words)
        return _pack_segments(
            self.doc_ids, self.starts, self.lengths, vocabulary, codes.astype(np.int32)
        )

    def windows(
        self, width: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct window keys, plus each window's key index, segment index and position in `words`."""
        n_windows = np.maximum(self.lengths - width + 1, 0)
        positions = concat_ranges(lengths_to_bounds(self.lengths)[:-1], n_windows)
        keys, key_indexes = np.unique(
            window_hashes(self.words, width)[positions], return_inverse=True
        )
        return (
            keys,
            key_indexes,
            np.repeat(np.arange(len(n_windows)), n_windows),
            positions,
        )

    def covered(
        self, segment_indexes: np.ndarray, positions: np.ndarray, width: int
    ) -> tuple[np.ndarray, ...]:
        """Merge the given windows into disjoint spans and return their (doc_ids, starts, lengths)."""
        doc_ids = self.doc_ids[segment_indexes]
        starts = self._in_document(segment_indexes, positions)
        run_starts, extents = _group_nearby_positions(doc_ids, starts, gap=width)
        return doc_ids[run_starts], starts[run_starts], extents + width

    def narrowed(
        self, segment_indexes: np.ndarray, positions: np.ndarray, width: int, least: int
    ) -> _CandidateSegments:
        """Merge consecutive windows into segments, dropping segments shorter than `least` words."""
        run_starts, extents = _group_nearby_positions(segment_indexes, positions, gap=1)
        is_long = extents + width >= least
        parent_indexes = segment_indexes[run_starts[is_long]]
        starts = positions[run_starts[is_long]]
        lengths = extents[is_long] + width
        word_hashes = self.words[concat_ranges(starts, lengths)]
        return _CandidateSegments(
            self.doc_ids[parent_indexes],
            self._in_document(parent_indexes, starts),
            lengths,
            word_hashes,
        )

    def _in_document(
        self, segment_indexes: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        return (
            positions
            + (self.starts - lengths_to_bounds(self.lengths)[:-1])[segment_indexes]
        )


def _group_nearby_positions(
    group_ids: np.ndarray, positions: np.ndarray, gap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find runs of positions at most `gap` apart within a group. Return each run's start index and first-to-last distance."""
    is_run_start = (np.diff(positions, prepend=0) > gap) | (
        np.diff(group_ids, prepend=0) != 0
    )
    bounds = run_bounds(np.cumsum(is_run_start))
    return bounds[:-1], positions[bounds[1:] - 1] - positions[bounds[:-1]]


def _pack_segments(*arrays: np.ndarray) -> dict[str, pa.Array]:
    return dict(
        zip(("doc_ids", "starts", "lengths", "vocabulary", "codes"), map(pack, arrays))
    )


def _documents_to_segments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        words = split_words(chunk["text"])
        doc_ids = chunk["doc_id"].to_numpy()
        starts = np.zeros_like(doc_ids)
        lengths = np.diff(words.bounds)
        yield pa.record_batch(
            _pack_segments(
                doc_ids, starts, lengths, words.vocabulary_hashes(), words.codes
            )
        )


def _find_matches_at_all_levels(
    scratch: ScratchSpace, texts_df: DataFrame, min_words: int, max_words: int | None
) -> DataFrame:
    """Return the matches from every level whose window width is at least `min_words`."""
    n_windows = total_text_bytes(texts_df) // _BYTES_PER_WORD + 1
    level = _Level(
        -(-min_words // 4), min_words, exchange.estimate_shard_count(n_windows)
    )
    blocks_df = exchange.store_blocks(
        scratch,
        texts_df.mapInArrow(_documents_to_segments, _SEGMENTS_SCHEMA),
        level.n_shards,
    )
    match_dfs = [empty_table(texts_df.sparkSession, _MATCHES_SCHEMA)]
    while n_windows and (max_words is None or level.width <= max(min_words, max_words)):
        extended_df = _extend_matches(
            blocks_df, _count_windows(blocks_df, level), level
        )
        next_blocks_df = scratch.store_by(
            extended_df,
            "block",
            exchange.estimate_bucket_count(texts_df, level.n_shards),
        )
        if level.width <= min_words:
            scratch.discard(blocks_df)
        if level.width >= min_words:
            match_dfs.append(next_blocks_df.selectExpr("inline(findings)"))
        blocks_df = next_blocks_df
        n_windows = next_blocks_df.select(F.sum("n_windows")).first()[0] or 0
        level = _Level(
            level.next_width, min_words, exchange.estimate_shard_count(n_windows)
        )
    return reduce(DataFrame.union, match_dfs)


def _count_windows(blocks_df: DataFrame, level: _Level) -> DataFrame:
    """Flag each block's windows that also occur in other blocks and, at the `min_words` level, in an earlier document."""

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in exchange.iter_rows(batches):
            segments = _CandidateSegments.read(block)
            keys, key_indexes, segment_indexes, _ = segments.windows(level.width)
            payload = {}
            if level.removes:
                payload["first_doc"], _ = exchange.min_max_by_group(
                    key_indexes, len(keys), segments.doc_ids[segment_indexes]
                )
            yield exchange.build_requests(
                block, keys, level.n_shards, level.key_bytes, **payload
            )

    def resolve_requests(requests: pa.Table) -> pa.Table:
        fingerprints, bounds = exchange.unpack_requests(requests, level.key_bytes)
        key_indexes, keys = pd.factorize(fingerprints)
        statuses = np.where(
            np.bincount(key_indexes)[key_indexes] > 1, _ELSEWHERE, _NOWHERE_ELSE
        ).astype(np.int8)
        if level.removes:
            min_doc_ids = unpack(requests["first_doc"])
            statuses[
                exchange.min_max_by_group(key_indexes, len(keys), min_doc_ids)[0][
                    key_indexes
                ]
                < min_doc_ids
            ] = _EARLIER
        return exchange.build_responses(requests, verdicts=pack(statuses, bounds))

    request_schema = f"shard int, fingerprints binary, {'first_doc binary, ' if level.removes else ''}block bigint"
    requests_df = blocks_df.drop("findings").mapInArrow(emit_requests, request_schema)
    return requests_df.groupBy("shard").applyInArrow(
        resolve_requests, "block bigint, shard int, verdicts binary"
    )


def _extend_matches(
    blocks_df: DataFrame, responses_df: DataFrame, level: _Level
) -> DataFrame:
    """Compute each block's matches at this level and its candidate segments for the next."""

    def extend_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        segments = _CandidateSegments.read(block)
        width = level.width
        keys, key_indexes, segment_indexes, positions = segments.windows(width)
        doc_ids = segments.doc_ids[segment_indexes]
        min_doc_ids, max_doc_ids = exchange.min_max_by_group(
            key_indexes, len(keys), doc_ids
        )
        statuses = exchange.unpack_responses(block_responses, "verdicts", np.int8)
        is_duplicate = ((statuses != _NOWHERE_ELSE) | (min_doc_ids < max_doc_ids))[
            key_indexes
        ]
        should_remove = (
            (statuses == _EARLIER)[key_indexes] | (min_doc_ids[key_indexes] < doc_ids)
        ) & level.removes

        removed_spans = segments.covered(
            segment_indexes[should_remove], positions[should_remove], width
        )
        next_segments = segments.narrowed(
            segment_indexes[is_duplicate],
            positions[is_duplicate],
            width,
            least=level.next_width,
        )
        return pa.table(
            {
                "block": block["block"],
                "n_windows": [(next_segments.lengths - level.next_width + 1).sum()],
                "findings": _pack_matches(
                    width, pd.unique(doc_ids[is_duplicate]), removed_spans
                ),
                **next_segments.cells(),
            }
        )

    return (
        blocks_df.drop("findings")
        .groupBy("block")
        .cogroup(responses_df.groupBy("block"))
        .applyInArrow(extend_block, _LEVEL_SCHEMA)
    )


def _pack_matches(
    width: int, matched_doc_ids: np.ndarray, removed_spans: tuple[np.ndarray, ...]
) -> pa.Array:
    """Build a single-row list array of the spans to remove, plus a zero-length span per document matched at this width."""
    zeros = np.zeros_like(matched_doc_ids)
    doc_ids, starts, lengths = map(
        np.concatenate, zip(removed_spans, (matched_doc_ids, zeros, zeros))
    )
    fields = {
        "doc_id": doc_ids,
        "width": np.full_like(doc_ids, width),
        "start": starts,
        "length": lengths,
    }
    return pa.ListArray.from_arrays(
        [0, len(doc_ids)], pa.record_batch(fields).to_struct_array()
    )
