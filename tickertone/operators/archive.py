"""Article archive analytics: publisher bias, syndication, news volume spikes and topic overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.operators.skew import (
    Lookup,
    join_lookup,
    repartition_for_compute,
    explode_tile_pairs,
    collect_tile_sides,
)
from tickertone.session import materialize

TOPICS_PER_BLOCK = 1000


def sentiment_by_period(scored: DataFrame) -> DataFrame:
    """Aggregate title sentiment by month, year, topic and overall. Rows are aggregated by month before the rollup."""
    monthly = scored.groupBy(
        "topic",
        F.year("news_date").alias("news_year"),
        F.month("news_date").alias("news_month"),
    ).agg(
        F.expr("count(*) AS n"),
        F.expr("count_if(log_odds > 0) AS positive"),
        F.expr("sum(sentiment) AS total"),
    )
    return (
        monthly.rollup("topic", "news_year", "news_month")
        .agg(
            F.expr(
                "elt(bit_count(grouping_id()) + 1, 'month', 'year', 'topic', 'total') AS grain"
            ),
            F.expr("sum(n) AS n_titles"),
            F.expr("sum(positive) AS n_positive"),
            F.expr("sum(total) / sum(n) AS sentiment"),
        )
        .select(
            "grain",
            "topic",
            "news_year",
            "news_month",
            "n_titles",
            "n_positive",
            "sentiment",
        )
    )


def site_bias(scored: DataFrame) -> DataFrame:
    """Compare each site's mean sentiment with that of other sites on the same topics and days.

    The peer mean is computed by subtracting the site's contribution from the daily totals, which avoids a
    pairwise self-join.
    """
    site_totals = materialize(
        scored.groupBy("topic", "news_date", "site").agg(
            F.expr("count(*) AS n"), F.expr("sum(sentiment) AS total")
        )
    )
    daily_totals = (
        site_totals.groupBy("topic", "news_date")
        .agg(
            F.expr("count(*) AS n_sites"),
            F.expr("sum(n) AS day_n"),
            F.expr("sum(total) AS day_total"),
        )
        .filter("n_sites > 1")
    )
    return (
        join_lookup(site_totals, daily_totals, ["topic", "news_date"])
        .groupBy("site")
        .agg(
            F.expr("sum(n) AS n_items"),
            F.expr("sum(total) / sum(n) AS sentiment"),
            F.expr(
                "sum(n * (day_total - total) / (day_n - n)) / sum(n) AS peer_sentiment"
            ),
        )
    )


def find_syndicated_titles(articles: DataFrame, min_sites: int) -> DataFrame:
    """Return titles seen on at least `min_sites` sites, with site and country counts and the earliest site."""
    return (
        articles.dropna(subset=["title", "site"])
        .groupBy("title")
        .agg(
            F.expr("count(DISTINCT site) AS n_sites"),
            F.expr("count(DISTINCT country) AS n_countries"),
            F.expr("min(struct(seen_at, site)) AS earliest"),
            F.expr("max(seen_at) AS last_seen"),
        )
        .filter(f"n_sites >= {min_sites}")
        .selectExpr(
            "title",
            "n_sites",
            "n_countries",
            "earliest.seen_at AS first_seen",
            "last_seen",
            "earliest.site AS first_site",
        )
    )


def detect_volume_spikes(
    articles: DataFrame, lookback_days: int, factor: float, min_articles: int
) -> DataFrame:
    """Return days when a topic's distinct link count exceeds `factor` times its trailing `lookback_days` daily mean."""
    trailing_window = (
        Window.partitionBy("topic")
        .orderBy(F.unix_date("news_date"))
        .rangeBetween(-lookback_days, -1)
    )
    return (
        articles.filter("link IS NOT NULL")
        .groupBy("topic", F.to_date("seen_at").alias("news_date"))
        .agg(F.expr("count(DISTINCT link) AS n_articles"))
        .withColumn(
            "n_previous",
            F.coalesce(F.sum("n_articles").over(trailing_window), F.lit(0)),
        )
        .filter(
            f"n_articles >= {min_articles} AND {lookback_days} * n_articles > {factor} * n_previous"
        )
    )


def count_shared_links(
    topic_links: DataFrame, block_size: int = TOPICS_PER_BLOCK
) -> DataFrame:
    """Return the shared link count and Jaccard index (`importance`) for each pair of topics with links in common.

    `topic_links` must contain distinct (topic, link) rows. Links with many topics are split into tiles to limit
    skew, and identical tiles are aggregated before being exploded into topic pairs.
    """
    topic_links = materialize(topic_links)
    tiles = (
        collect_tile_sides(topic_links, ["link"], "topic", block_size)
        .groupBy("side_a", "side_b")
        .count()
    )
    pairs = (
        explode_tile_pairs(repartition_for_compute(tiles))
        .groupBy(
            F.expr("least(one, other) AS topic_a"),
            F.expr("greatest(one, other) AS topic_b"),
        )
        .agg(F.expr("sum(count) AS n_shared"))
    )
    link_counts = Lookup.of(topic_links.groupBy("topic").count())
    for side in "ab":
        pairs = link_counts.named(f"topic_{side}", f"n_{side}").join_to(
            pairs, [f"topic_{side}"]
        )
    return pairs.selectExpr(
        "topic_a",
        "topic_b",
        "n_shared",
        "n_shared / (n_a + n_b - n_shared) AS importance",
    )


def label_coverage(articles: DataFrame, labels: DataFrame) -> DataFrame:
    """Count article and label rows per title, using a union and one aggregation instead of a full outer join."""
    titles = articles.selectExpr("title", "false AS is_label").unionByName(
        labels.selectExpr("title", "true AS is_label")
    )
    status_sql = "CASE WHEN n_labels = 0 THEN 'unlabelled' WHEN n_articles = 0 THEN 'unused' ELSE 'both' END"
    return (
        titles.filter("title IS NOT NULL")
        .groupBy("title")
        .agg(
            F.expr("count_if(NOT is_label) AS n_articles"),
            F.expr("count_if(is_label) AS n_labels"),
        )
        .withColumn("status", F.expr(status_sql))
    )
