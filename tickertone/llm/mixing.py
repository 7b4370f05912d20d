"""Weighted mixing of sources into shards of fixed-length word blocks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.llm.corpus import keep_spans, deduplicate_by_id, extract_words
from tickertone.llm.ordering import with_shuffled_offsets, permute_column
from tickertone.llm.scratch import persist_table
from tickertone.operators.skew import Lookup, repartition_for_compute

FAN_OUT = 64

_DRAWS_SCHEMA = "shard bigint, source_no int, first_draw bigint, n_draws bigint, first_slot bigint, n_slots bigint"


@dataclass(frozen=True)
class SourceMix:
    """The assignment of document spans to output blocks.

    documents   (doc_id, source, size, source_size, target): sizes and the source's target are word counts
    spans       (shard, slot, offset, source, epoch, doc_id, start, length): maps `length` words of a document,
                beginning at `start`, to `offset` in the block at (shard, slot)
    """

    documents: DataFrame
    spans: DataFrame

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Assemble the (shard, slot, source, words) blocks from the documents used to build the mix."""
        spans_by_doc = self.spans.groupBy("doc_id").agg(
            F.collect_list(F.struct("*")).alias("spans")
        )
        parts = (
            deduplicate_by_id(docs.select("doc_id", "text"))
            .join(spans_by_doc, "doc_id")
            .select(extract_words("text").alias("words"), "spans")
            .selectExpr("words", "inline(spans)")
            .selectExpr(
                "shard",
                "slot",
                "source",
                "struct(offset, slice(words, start + 1, length) AS words) AS part",
            )
        )
        sorted_parts = F.sort_array(F.collect_list("part"))
        return parts.groupBy("shard", "slot", "source").agg(
            F.flatten(sorted_parts.words).alias("words")
        )

    def taken_documents(self, docs: DataFrame) -> DataFrame:
        """Return each row of `docs` once per epoch that samples it, with `text` reduced to the sampled words."""
        sampled = self.spans.groupBy("doc_id", "epoch").agg(
            F.expr("sort_array(collect_list(struct(start, length))) AS spans"),
            F.expr("sum(length) AS n_taken"),
        )
        with_sizes = sampled.join(self.documents.select("doc_id", "size"), "doc_id")
        text = F.when(F.expr("n_taken = size"), F.col("row.text")).otherwise(
            keep_spans("row.text", F.col("spans"))
        )
        rows = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row"))
        return (
            rows.join(with_sizes, "doc_id")
            .select(F.col("row").withField("text", text).alias("row"))
            .select("row.*")
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    volume: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 1024,
    shard_blocks: int = 4096,
    seed: int = 0,
) -> SourceMix:
    """Sample `volume` times the total word count of `docs`, weighted by the (source, weight) rows of `weights`.

    Each source is capped at `max_epochs` epochs, and any shortfall is redistributed to the others by weight. Each
    source is concatenated into one stream and split into blocks. Every shard samples its slot count per source
    from a multinomial over the remaining blocks. The n-th draw of a source in an epoch is mapped through that
    epoch's permutation of its block indices, then joined to the documents on block index. A source's last block is
    truncated to meet its target, rounded to a whole word. The mix is deterministic for a given input and `seed`.

    A null source is treated as a regular source, and sources without a positive weight are not sampled. Null text
    counts as empty. Rows with a null `doc_id` are dropped, and the rest are deduplicated by `doc_id`, keeping the
    greatest text. Other columns are ignored. Empty input produces an empty mix. Single-task steps process at most
    one row per source.
    """
    doc_sizes = deduplicate_by_id(docs.select("doc_id", "text", "source")).select(
        "doc_id", "source", F.size(extract_words("text")).cast("bigint").alias("size")
    )
    stream = with_shuffled_offsets(
        doc_sizes,
        "begin",
        line=F.col("source"),
        length=F.col("size"),
        identity=["doc_id"],
        seed=seed,
    )
    stream = stream.withColumn("source_key", F.struct("source"))
    sources = Lookup.of(
        _compute_targets(stream, weights, volume, max_epochs).selectExpr(
            "*",
            "bigint(round(target)) AS quota",
            f"(source_size + {block_words - 1}) div {block_words} AS n_blocks",
        )
    )
    docs_with_targets = sources.join_to(stream, ["source_key"])
    slots = _assign_slots(sources, block_words, shard_blocks, seed)

    block_begin = f"block * {block_words}"
    end = "begin + size"
    parts = (
        docs_with_targets.where("size > 0")
        .selectExpr(
            "*",
            f"explode(sequence(begin div {block_words}, ({end} - 1) div {block_words})) AS block",
        )
        .selectExpr(
            "source_no",
            "block",
            "source",
            "doc_id",
            f"greatest({block_begin} - begin, 0) AS start",
            f"greatest(begin - {block_begin}, 0) AS offset",
            f"{end} - {block_begin} AS end_offset",
        )
    )
    length_expr = "least(end_offset, n_words) - offset AS length"
    spans = slots.join(parts, ["source_no", "block"]).where("offset < n_words")
    return SourceMix(
        docs_with_targets.select("doc_id", "source", "size", "source_size", "target"),
        persist_table(
            spans.selectExpr(
                "shard",
                "slot",
                "offset",
                "source",
                "epoch",
                "doc_id",
                "start",
                length_expr,
            )
        ),
    )


def _compute_targets(
    stream: DataFrame, weights: DataFrame, volume: float, max_epochs: int
) -> DataFrame:
    """Allocate target word counts by water-filling, returning (source_key, source_no, source_size, target).

    Sort the sources by capacity / weight. For each one, compute the remaining words per unit of weight, assuming
    all earlier sources are exhausted. This rate rises while the assumption holds, so its maximum is the true rate.
    """
    valid_weights = weights.where("weight > 0 AND NOT isnan(weight)").groupBy(
        F.struct("source").alias("source_key")
    )
    sources = (
        stream.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"))
        .join(
            valid_weights.agg(F.expr("double(max(weight)) AS weight")),
            "source_key",
            "left",
        )
        .selectExpr("*", f"if(weight IS NULL, 0, source_size * {max_epochs}) AS most")
    )
    window = Window.orderBy(F.expr("most / weight"), "source_key")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    allocated = F.sum("most").over(window) - F.col("most")
    remaining_weight = (
        F.sum("weight").over(full_window)
        - F.sum("weight").over(window)
        + F.col("weight")
    )
    rates = sources.withColumn(
        "rate",
        (F.sum("source_size").over(full_window) * volume - allocated)
        / remaining_weight,
    )
    return rates.select(
        "source_key",
        F.row_number().over(window).alias("source_no"),
        "source_size",
        F.least(
            F.col("most").cast("double"),
            F.max("rate").over(full_window) * F.col("weight"),
        ).alias("target"),
    )


def _assign_slots(
    sources: Lookup, block_words: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign a block and word limit to each slot, returning (shard, slot, source_no, epoch, block, n_words)."""
    n_draws = f"quota div source_size * n_blocks + (quota % source_size + {block_words - 1}) div {block_words}"
    active_sources = sources.table.where("quota > 0")
    draws = active_sources.selectExpr(
        "0L AS shard", "source_no", "0L AS first_draw", f"{n_draws} AS n_draws"
    )
    n_slots = draws.select(F.sum("n_draws")).first()[0] or 0
    strides = [1]
    while strides[-1] * FAN_OUT * shard_blocks < n_slots:
        strides.append(strides[-1] * FAN_OUT)
    for stride in reversed(strides):
        draws = _split_draws(draws, stride, shard_blocks, seed)

    indexed_draws = (
        repartition_for_compute(
            sources.join_to(persist_table(draws), ["source_no"]), "shard", "source_no"
        )
        .selectExpr("*", "explode(sequence(0, n_draws - 1)) AS n")
        .selectExpr(
            "*",
            "(first_draw + n) div n_blocks AS epoch",
            "(first_draw + n) % n_blocks AS turn",
        )
    )
    # Permute only full blocks. The partial block stays last in each epoch, so the word count before any draw is known.
    n_full_blocks = F.expr(f"source_size div {block_words}")
    return indexed_draws.select(
        "shard",
        permute_column(
            F.expr("first_slot + n"), F.col("n_slots"), F.xxhash64(F.lit(seed), "shard")
        ).alias("slot"),
        "source_no",
        "epoch",
        permute_column(
            F.col("turn"), n_full_blocks, F.xxhash64(F.lit(seed), "source_key", "epoch")
        ).alias("block"),
        F.expr(
            f"least({block_words}, quota - epoch * source_size - turn * {block_words}) AS n_words"
        ),
    )


def _split_draws(
    draws: DataFrame, stride: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Split the draws of each shard range, keyed by its first `shard`, across subranges of `stride` shards."""

    def split_range(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("source_no")
        shard = int(group["shard"].iloc[0])
        remaining = group["n_draws"].to_numpy()
        first_draw = group["first_draw"].to_numpy()
        rng = np.random.default_rng([seed % 2**64, stride, shard])
        parts = []
        while remaining.any():
            n_slots = min(stride * shard_blocks, remaining.sum())
            counts = _bounded_multinomial(rng, n_slots, remaining)
            part = group.assign(shard=shard, first_draw=first_draw, n_draws=counts)
            parts.append(
                part.assign(first_slot=counts.cumsum() - counts, n_slots=n_slots)[
                    counts > 0
                ]
            )
            shard = shard + stride
            remaining = remaining - counts
            first_draw = first_draw + counts
        return pd.concat(parts)

    return draws.groupBy("shard").applyInPandas(split_range, _DRAWS_SCHEMA)


def _bounded_multinomial(
    rng: np.random.Generator, n_draws: int, limits: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts proportional to `limits`, resampling any excess among the other categories."""
    counts = np.zeros_like(limits)
    while n_remaining := n_draws - counts.sum():
        capacity = limits - counts
        counts += np.minimum(
            rng.multinomial(n_remaining, capacity / capacity.sum()), capacity
        )
    return counts
