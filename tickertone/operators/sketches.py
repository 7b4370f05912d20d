"""Approximate aggregations over the article archive using mergeable sketches and sampling."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.operators.lexicon import Lexicon
from tickertone.operators.sentiment import Classifier, score_titles, with_sentiment
from tickertone.operators.skew import join_lookup
from tickertone.session import materialize

# 2**14 registers give distinct counts a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
# This many counters keep the error in a frequent site's count below 0.04% of all rows.
TRACKED_SITES = 10_000
# Split the merge of each group's partial sketches into this many parts to avoid a single-task bottleneck.
MERGE_PARTS = 16


def estimate_distinct_counts(dated_df: DataFrame) -> DataFrame:
    """Estimate distinct titles and sites per topic and month, and merge the monthly sketches for an 'all' total."""

    def build_hll_expr(column: str) -> str:
        # Hash the value first, because the sketch would otherwise skip empty strings.
        return f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {HLL_PRECISION}) AS {column}s"

    salted_df = dated_df.select("topic", "seen_at", "title", "site").withColumn(
        "part", F.spark_partition_id() % MERGE_PARTS
    )
    monthly_df = salted_df.groupBy(
        "topic", F.expr("trunc(seen_at, 'month') AS month"), "part"
    ).agg(
        F.expr("count(*) AS n_rows"),
        F.expr(build_hll_expr("title")),
        F.expr(build_hll_expr("site")),
    )
    return (
        monthly_df.selectExpr(
            "*", "explode(array(date_format(month, 'yyyy-MM'), 'all')) AS news_month"
        )
        .groupBy("topic", "news_month")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("hll_sketch_estimate(hll_union_agg(titles)) AS est_titles"),
            F.expr("hll_sketch_estimate(hll_union_agg(sites)) AS est_sites"),
        )
    )


def estimate_sentiment_quantiles(titles_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Estimate each topic's 5%, 50% and 95% sentiment quantiles from (topic, title) rows, including duplicates.

    Rows are scored map-side, so only the per-task sketches are shuffled.
    """
    quantiles_expr = f"percentile_approx(sentiment, array(0.05, 0.5, 0.95), {QUANTILE_ACCURACY}) AS q"
    return (
        lexicon.score_each(titles_df, ["topic"])
        .groupBy("topic")
        .agg(F.expr("count(*) AS n_rows"), F.expr(quantiles_expr))
        .selectExpr("topic", "n_rows", "q[0] AS p05", "q[1] AS p50", "q[2] AS p95")
    )


def find_frequent_sites(articles_df: DataFrame, min_share: float) -> DataFrame:
    """Find all sites with at least `min_share` of their language's rows. May include sites with 90% of that share."""
    if not 0 < min_share <= 1:
        raise ValueError(f"the share must be above 0 and at most 1, not {min_share}")
    share_cutoff = 0.9 * min_share
    max_sites = math.ceil(1 / share_cutoff) + 1
    n_tracked = max(TRACKED_SITES, 40 * max_sites)
    return (
        articles_df.filter("lang IS NOT NULL AND site IS NOT NULL")
        .groupBy("lang", F.expr(f"pmod(hash(site), {MERGE_PARTS})"))
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"approx_top_k(site, {2 * max_sites}, {n_tracked}) AS top"),
        )
        .withColumn("n_rows", F.sum("n").over(Window.partitionBy("lang")))
        .selectExpr("lang", "n_rows", "inline(top) AS (site, est_rows)")
        .filter(f"est_rows >= {share_cutoff}D * n_rows")
        .select("lang", "site", "n_rows", "est_rows")
    )


def estimate_mean_sentiment(
    titles_df: DataFrame, classifier: Classifier, sample_size: int, seed: int
) -> DataFrame:
    """Estimate mean sentiment from a uniform sample of each topic's distinct titles, classifying only the sample.

    Uses bottom-k sampling on title hashes. A hash cutoff limits the rows ranked in a single task. It lies far
    enough above the expected k-th hash that only one sample in 10**20 ends up too small.
    """
    population_df = titles_df.distinct().withColumn(
        "draw", F.xxhash64("topic", "title", F.lit(seed))
    )
    counts_df = population_df.groupBy("topic").agg(F.expr("count(title) AS n_titles"))
    n_expected = sample_size + 10 * math.sqrt(sample_size) + 50
    candidates_df = join_lookup(population_df, counts_df, ["topic"]).filter(
        f"(draw / pow(2, 64) + 0.5) * n_titles <= {n_expected}"
    )
    hash_rank = F.row_number().over(
        Window.partitionBy("topic").orderBy("draw", "title")
    )
    sample_df = materialize(
        candidates_df.withColumn("place", hash_rank).filter(f"place <= {sample_size}")
    )
    return (
        with_sentiment(sample_df, score_titles(sample_df, classifier))
        .groupBy("topic", "n_titles")
        .agg(F.expr("count(*) AS n_scored"), F.expr("avg(sentiment) AS est_sentiment"))
    )
