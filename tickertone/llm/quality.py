"""Quality filtering by perplexity, using a model trained on trusted text and per-language thresholds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm import exchange
from tickertone.llm.corpus import deduplicate_by_id
from tickertone.llm.language_model import LanguageModel
from tickertone.llm.scratch import ScratchSpace, persist_table
from tickertone.llm.words import CHUNK_BYTES
from tickertone.operators.skew import join_lookup

# Log perplexity is binned at this resolution so quantiles can be computed over all rows in bounded memory.
GRID_STEPS = 1000

_BYTES_PER_WORD = 6


def classify_quality(
    docs_df: DataFrame,
    trusted_ids_df: DataFrame,
    *,
    order: int = 3,
    quantile: float = 0.99,
    iqr_multiplier: float = 3.0,
    passes: int = 4,
) -> DataFrame:
    """Classify documents by perplexity under a Kneser-Ney model trained on those in `trusted_ids_df`.

    Returns (doc_id, lang, n_words, perplexity, threshold, kept).

    Texts are hashed into two folds, and each fold is scored by a model trained on the other's trusted text. This
    prevents leakage and makes the trusted scores a held-out baseline. Each language's threshold is the `quantile`
    of its trusted perplexities. Small samples underestimate that tail, so the threshold is at least
    Q3 + `iqr_multiplier` * IQR on the log scale. A language with no trusted documents falls back to the quantiles
    of all its documents. The threshold is inclusive. Each fold is scored in up to `passes` passes, which reduces
    peak scratch disk usage without affecting results.

    Text that is null or has no words has no perplexity and is rejected. A null language forms its own group. If
    there is no trusted text, every document with words is kept. Rows with a null `doc_id` are dropped, and
    duplicate IDs keep the text that sorts last. Other columns are ignored. Empty input returns no rows.
    """
    trusted_flags_df = trusted_ids_df.select(
        "doc_id", F.lit(True).alias("is_trusted")
    ).distinct()
    flagged_df = join_lookup(
        deduplicate_by_id(docs_df.select("doc_id", "text", "lang")),
        trusted_flags_df,
        ["doc_id"],
        "left",
    )
    folds_df = flagged_df.withColumn("half", F.pmod(F.xxhash64("text"), F.lit(2)))
    with ScratchSpace(docs_df.sparkSession) as scratch:
        metadata_df = scratch.store(
            folds_df.withColumn("n_bytes", F.octet_length("text")).drop("text")
        )
        passes, n_shards = _plan_passes_and_shards(metadata_df, order, passes)
        score_dfs = [
            score_df
            for fold in (0, 1)
            for score_df in _score_in_passes(
                scratch,
                folds_df.filter(f"half = {fold}"),
                folds_df.filter(f"half != {fold} AND is_trusted"),
                order=order,
                n_shards=n_shards,
                passes=passes,
            )
        ]
        scored_df = persist_table(
            metadata_df.join(reduce(DataFrame.union, score_dfs), "doc_id").withColumn(
                "language", F.struct("lang")
            )
        )
    with_thresholds_df = join_lookup(
        scored_df,
        _compute_thresholds(scored_df, quantile, iqr_multiplier),
        ["language"],
        "left",
    )
    kept_sql = "coalesce(perplexity <= threshold, false) AS kept"
    return with_thresholds_df.selectExpr(
        "doc_id", "lang", "n_words", "perplexity", "threshold", kept_sql
    )


def _plan_passes_and_shards(
    metadata_df: DataFrame, order: int, passes: int
) -> tuple[int, int]:
    """Cap the pass count to keep all cores busy, and choose a shard count that fits the model and one pass's lookups."""
    sizes = metadata_df.selectExpr(
        "sum(n_bytes)", "sum(n_bytes) FILTER (WHERE is_trusted)"
    ).first()
    fold_bytes, trusted_bytes = ((size or 0) // 2 for size in sizes)
    passes = min(
        passes,
        fold_bytes
        // (CHUNK_BYTES * metadata_df.sparkSession.sparkContext.defaultParallelism)
        + 1,
    )
    n_keys = max(2 * trusted_bytes, order * fold_bytes // passes) // _BYTES_PER_WORD
    return passes, exchange.estimate_shard_count(n_keys)


def _score_in_passes(
    result_scratch: ScratchSpace,
    texts_df: DataFrame,
    trusted_df: DataFrame,
    *,
    order: int,
    n_shards: int,
    passes: int,
) -> list[DataFrame]:
    score_dfs = []
    with ScratchSpace(texts_df.sparkSession) as model_scratch:
        model = LanguageModel.train(model_scratch, trusted_df, order, n_shards)
        for pass_index in range(passes):
            with ScratchSpace(texts_df.sparkSession) as block_scratch:
                batch_df = texts_df.filter(
                    F.pmod(F.xxhash64("doc_id"), F.lit(passes)) == pass_index
                )
                score_dfs.append(
                    result_scratch.store(model.perplexities(block_scratch, batch_df))
                )
    return score_dfs


def _compute_thresholds(
    scored_df: DataFrame, quantile: float, iqr_multiplier: float
) -> DataFrame:
    def compute_quantiles(bins: Column) -> Column:
        return F.percentile(bins, [0.25, 0.75, quantile])

    perplexity_bin = F.floor(F.log("perplexity") * GRID_STEPS) + 1
    quantiles = F.coalesce(
        compute_quantiles(F.when(F.col("is_trusted"), perplexity_bin)),
        compute_quantiles(perplexity_bin),
    )
    return (
        scored_df.groupBy("language")
        .agg(quantiles.alias("at"))
        .selectExpr(
            "language",
            f"exp(greatest(at[2], at[1] + {iqr_multiplier} * (at[1] - at[0])) / {GRID_STEPS}) AS threshold",
        )
    )
