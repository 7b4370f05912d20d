"""Near-duplicate clustering: LSH banding generates candidates, and exact Jaccard similarity verifies them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.llm import exchange, sketching
from tickertone.llm.components import label_components, relabel
from tickertone.llm.corpus import deduplicate_by_id
from tickertone.llm.exchange import pack, unpack
from tickertone.llm.scratch import ScratchSpace, persist_table
from tickertone.llm.words import lengths_to_bounds, iter_chunks, run_bounds
from tickertone.operators.skew import Lookup, SaltedRows, join_lookup
from tickertone.sources.tables import empty_table

# Initial and maximum number of pivots per bucket in a comparison round. Rounds repeat until all buckets are resolved.
FIRST_PIVOTS, MOST_PIVOTS = 4, 256

_MEMBERS_PER_FILE = 100_000
_BLOCK_SHINGLES = 500_000
_MEMBERS_SCHEMA = "bucket bigint, doc_id bigint, size bigint, reach bigint"


def group_near_duplicates(
    docs: DataFrame,
    *,
    percent: int = 75,
    shingle_words: int = 5,
    n_bands: int = 40,
    band_bins: int = 5,
) -> DataFrame:
    """Cluster near-duplicate documents, returning (doc_id, n_shingles, component_id, kept).

    `component_id` is the minimum id in the connected component, and `kept` flags the document with that id.

    Two documents match if their shingle sets have a Jaccard similarity of at least `percent`. Identical sets are
    merged first. The rest become candidates when their sketches agree in any band. The default bands miss 2 in
    100,000 pairs at exactly 75%, and 1 in 8 million at 80%. Buckets are neither capped nor expanded into all pairs:
    members are compared with the smallest one, and any still in different clusters are resolved exactly by prefix
    filtering on their rare shingles.

    Texts that are null or have no words match nothing and are kept. Rows with a null `doc_id` are dropped, and the
    rest are deduplicated by `doc_id`, keeping the greatest text. Other columns are ignored. Empty input produces
    empty output.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must lie between 1 and 100")
    texts = deduplicate_by_id(docs.selectExpr("bigint(doc_id) AS doc_id", "text"))
    with ScratchSpace(docs.sparkSession) as scratch:
        sketches = scratch.store(
            _sketch_documents(texts, shingle_words, n_bands, band_bins)
        )
        canonical_ids = scratch.store(_find_canonical_docs(sketches))
        distinct = sketches.join(
            canonical_ids.where("doc_id = original AND size > 0"), "doc_id", "left_semi"
        )
        members = scratch.store(_find_candidate_buckets(distinct, percent))
        n_files = members.count() // _MEMBERS_PER_FILE + 1
        candidates = join_lookup(
            texts, members.select("doc_id").distinct().repartition(n_files), ["doc_id"]
        )
        clusterer = _DuplicateClusterer(
            scratch,
            scratch.store(_shingle_documents(candidates, shingle_words)),
            percent,
            n_files,
        )

        unresolved = clusterer.compare_with_pivots(
            members.withColumn("label", F.col("doc_id")), 1
        )
        if not unresolved.isEmpty():
            unresolved, n_pivots = clusterer.by_rare_shingles(unresolved), FIRST_PIVOTS
            while not unresolved.isEmpty():
                unresolved, n_pivots = clusterer.compare_with_pivots(
                    unresolved, n_pivots
                ), min(4 * n_pivots, MOST_PIVOTS)

        labelled = SaltedRows(canonical_ids, ["original"]).join(
            clusterer.least_members().toDF("original", "label"), "left"
        )
        clustered = labelled.selectExpr(
            "doc_id", "size AS n_shingles", "coalesce(label, original) AS component_id"
        )
        return persist_table(clustered.selectExpr("*", "doc_id = component_id AS kept"))


def _to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        bounds.astype(np.int32), values.reshape(-1).view(np.int64)
    )


def _sketch_documents(
    texts: DataFrame, shingle_words: int, n_bands: int, band_bins: int
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingles, bounds = sketching.shingle_sets(chunk["text"], shingle_words)
            keys = sketching.band_keys(
                sketching.compute_sketches(shingles, bounds, n_bands * band_bins),
                n_bands,
            )
            row_bounds = np.arange(chunk.num_rows + 1)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "size": np.diff(bounds),
                    "digest": pack(sketching.set_digests(shingles, bounds), row_bounds),
                    "buckets": _to_list_array(keys, row_bounds * n_bands),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id bigint, size bigint, digest binary, buckets array<bigint>",
    )


def _shingle_documents(texts: DataFrame, shingle_words: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            shingle_sets = _to_list_array(
                *sketching.shingle_sets(chunk["text"], shingle_words)
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "shingles": shingle_sets})

    return texts.mapInArrow(shingle_batches, "doc_id bigint, shingles array<bigint>")


def _find_canonical_docs(sketches: DataFrame) -> DataFrame:
    """Return (doc_id, size, original), where `original` is the minimum `doc_id` with the same shingle set."""
    by_digest = (
        sketches.where("size > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("least"), F.count("*").alias("n"))
    )
    joined = join_lookup(
        sketches.drop("buckets"), by_digest.where("n > 1").drop("n"), ["digest"], "left"
    )
    return joined.selectExpr("doc_id", "size", "coalesce(least, doc_id) AS original")


def _find_candidate_buckets(sketches: DataFrame, percent: int) -> DataFrame:
    """Return the members of all non-singleton buckets. `reach` is the maximum set size that a member can match."""
    members = sketches.selectExpr("explode(buckets) AS bucket", "doc_id", "size")
    shared_buckets = (
        members.groupBy("bucket").count().where("count > 1").select("bucket")
    )
    return join_lookup(members, shared_buckets, ["bucket"]).selectExpr(
        "*", f"size * 100 div {percent} AS reach"
    )


class _DuplicateClusterer:
    """Builds clusters incrementally in `labels` (doc_id, label).

    A label is the id of a cluster's representative, which has no row of its own. Intermediate tables hold only
    candidate ids, so they are written as `n_files` files rather than one per shuffle partition.
    """

    def __init__(
        self, scratch: ScratchSpace, shingle_sets: DataFrame, percent: int, n_files: int
    ) -> None:
        self._scratch = scratch
        self._sets = shingle_sets
        self._percent = percent
        self._n_files = n_files
        self.labels = empty_table(
            shingle_sets.sparkSession, "doc_id bigint, label bigint"
        )

    def compare_with_pivots(self, members: DataFrame, n_pivots: int) -> DataFrame:
        """Compare each bucket's members with its `n_pivots` smallest, merge matches, and return unresolved members."""
        rank = F.row_number().over(
            Window.partitionBy("bucket").orderBy("size", "doc_id")
        )
        smallest = (
            members.withColumn("place", rank)
            .where(F.col("place") <= n_pivots)
            .groupBy("bucket")
        )
        pivots = smallest.agg(
            F.expr("collect_list(struct(doc_id, size, reach, label)) AS pivots")
        )
        with_pivots = self._store(SaltedRows(members, ["bucket"]).join(pivots))
        pairs = (
            with_pivots.selectExpr("*", "explode(pivots) AS other")
            .where("other.size < size OR (other.size = size AND other.doc_id < doc_id)")
            .where(
                "other.label != label AND other.size <= reach AND size <= other.reach"
            )
            .selectExpr(
                "doc_id",
                "label",
                "other.doc_id AS pivot_id",
                "other.label AS pivot_label",
            )
        )
        self._add_links(self._confirm(self._store(pairs.distinct())))
        return self._unsettled(
            with_pivots.where("NOT array_contains(pivots.doc_id, doc_id)").drop(
                "pivots", "label"
            )
        )

    def by_rare_shingles(self, members: DataFrame) -> DataFrame:
        """Rebucket the documents of `members` by rare shingles, so that every matching pair shares a bucket."""
        documents = self._store(members.select("doc_id", "size", "label").distinct())
        n_shards = exchange.estimate_shard_count(
            documents.select(F.sum("size")).first()[0]
        )
        labelled = join_lookup(self._sets, documents, ["doc_id"])
        return self._unsettled(
            self._store(
                _prefix_buckets(self._scratch, labelled, n_shards, self._percent)
            )
        )

    def least_members(self) -> DataFrame:
        """Return (doc_id, label) for each matched document, labelled with the minimum id in its cluster."""
        min_ids = Lookup.of(
            self.labels.groupBy("label").agg(
                F.least("label", F.min("doc_id")).alias("least")
            )
        )
        return relabel(self.labels, "label", min_ids).union(min_ids.table)

    def _store(self, df: DataFrame) -> DataFrame:
        return self._scratch.store(df.repartition(self._n_files))

    def _confirm(self, pairs: DataFrame) -> DataFrame:
        with_pivot = SaltedRows(pairs, ["pivot_id"]).join(
            self._sets.toDF("pivot_id", "pivot_shingles"), hint="merge"
        )
        set_pairs = with_pivot.join(self._sets.hint("merge"), "doc_id")
        overlap = "size(array_intersect(shingles, pivot_shingles))"
        total_size = "(bigint(size(shingles)) + size(pivot_shingles))"
        matches = set_pairs.where(
            f"{100 + self._percent}L * {overlap} >= {self._percent} * {total_size}"
        )
        return self._store(matches.select("label", "pivot_label"))

    def _add_links(self, edges: DataFrame) -> None:
        """Merge the clusters whose labels are connected by `edges`. Edges from earlier rounds are not reprocessed."""
        if not edges.isEmpty():
            label_updates = Lookup.of(
                label_components(self._scratch, edges).where("node != label")
            )
            self.labels = self._store(
                relabel(self.labels, "label", label_updates).union(label_updates.table)
            )

    def _unsettled(self, members: DataFrame) -> DataFrame:
        """Return the members, with their labels, that could still match another cluster in their bucket."""
        labelled = members.join(self.labels, "doc_id", "left").withColumn(
            "label", F.coalesce("label", "doc_id")
        )
        buckets = labelled.groupBy("bucket").agg(
            F.expr("min(size) AS least_size"),
            F.expr("min(label) < max(label) AS is_mixed"),
        )
        mixed = join_lookup(
            labelled,
            buckets.where("is_mixed").drop("is_mixed").repartition(self._n_files),
            ["bucket"],
        )
        return self._store(mixed.where("least_size <= reach").drop("least_size"))


def _prefix_buckets(
    scratch: ScratchSpace, shingle_sets: DataFrame, n_shards: int, percent: int
) -> DataFrame:
    """Bucket each set by its rarest shingles, using the prefix filter of Xiao et al. 2008.

    With shingles ordered by frequency, two matching sets both land in the bucket of their first common shingle.
    Their overlap cannot exceed either set's suffix length from that shingle, which bounds `reach`. Shingles unique
    to one cluster sort first and need no bucket, so documents that only share boilerplate get no buckets at all.
    """

    def build_frequency_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in exchange.iter_rows(batches):
            keys, key_idx = np.unique(
                unpack(block["shingles"], np.uint64), return_inverse=True
            )
            min_label, max_label = exchange.min_max_by_group(
                key_idx,
                len(keys),
                np.repeat(unpack(block["label"]), unpack(block["size"])),
            )
            yield exchange.build_requests(
                block,
                keys,
                n_shards,
                8,
                count=np.bincount(key_idx),
                low=min_label,
                high=max_label,
            )

    def select_prefixes(block: pa.Table, responses: pa.Table) -> pa.Table:
        shingles = unpack(block["shingles"], np.uint64)
        sizes = unpack(block["size"])
        frequency = exchange.unpack_responses(responses, "frequency")[
            np.unique(shingles, return_inverse=True)[1]
        ]
        shared_idx = np.flatnonzero(frequency)
        doc_idx = np.repeat(np.arange(len(sizes)), sizes)[shared_idx]
        shared_idx = shared_idx[np.lexsort((frequency[shared_idx], doc_idx))]
        max_overlap = np.cumsum(np.bincount(doc_idx))[doc_idx] - np.arange(
            len(shared_idx)
        )
        in_prefix = 100 * max_overlap >= percent * sizes[doc_idx]
        shared_idx = shared_idx[in_prefix]
        doc_idx = doc_idx[in_prefix]
        max_overlap = max_overlap[in_prefix]
        return pa.table(
            {
                "bucket": shingles[shared_idx].view(np.int64),
                "doc_id": unpack(block["doc_id"])[doc_idx],
                "size": sizes[doc_idx],
                "reach": max_overlap * (100 + percent) // percent - sizes[doc_idx],
            }
        )

    packed = shingle_sets.mapInArrow(
        _pack_sets, "doc_id binary, size binary, label binary, shingles binary"
    )
    blocks = exchange.store_blocks(scratch, packed, n_shards)
    request_fields = "fingerprints binary, count binary, low binary, high binary"
    requests = blocks.mapInArrow(
        build_frequency_requests, f"shard int, {request_fields}, block bigint"
    )
    responses = requests.groupBy("shard").applyInArrow(
        _count_shingle_frequencies, "block bigint, shard int, frequency binary"
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(select_prefixes, _MEMBERS_SCHEMA)
    )


def _pack_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bounds = run_bounds(
            lengths_to_bounds(batch["size"].to_numpy())[:-1] // _BLOCK_SHINGLES
        )
        for rows in map(batch.slice, bounds[:-1], np.diff(bounds)):
            columns = {
                name: pack(rows[name].to_numpy())
                for name in ("doc_id", "size", "label")
            }
            yield pa.record_batch(
                columns | {"shingles": pack(rows["shingles"].flatten().to_numpy())}
            )


def _count_shingle_frequencies(questions: pa.Table) -> pa.Table:
    """Return the document frequency of each requested shingle, or 0 if it occurs in only one cluster."""
    fingerprints, bounds = exchange.unpack_requests(questions, 8)
    key_idx, keys = pd.factorize(fingerprints)
    min_label, _ = exchange.min_max_by_group(
        key_idx, len(keys), unpack(questions["low"])
    )
    _, max_label = exchange.min_max_by_group(
        key_idx, len(keys), unpack(questions["high"])
    )
    frequency = np.bincount(key_idx, unpack(questions["count"])).astype(np.int64) * (
        min_label < max_label
    )
    return exchange.build_responses(
        questions, frequency=pack(frequency[key_idx], bounds)
    )
