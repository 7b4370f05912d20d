"""Persisted title scores and daily sentiment, updated incrementally with each batch of articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertone.operators.news import STORY_KEY, get_first_seen_dates
from tickertone.operators.sentiment import Classifier, score_titles, with_sentiment
from tickertone.session import materialize
from tickertone.sources.batches import UpsertTable

TOPIC_DAY_KEYS = ["topic", "news_date"]


class SentimentStore:
    """Maintains the `titles` and `daily` tables. Each title is counted once per topic, on its first-seen date."""

    def __init__(
        self, spark: SparkSession, store_dir: str, classifier: Classifier
    ) -> None:
        self._classifier = classifier
        schema = "topic string, title string, news_date date, sentiment double"
        self.titles = UpsertTable(
            spark, f"{store_dir}/titles", schema, STORY_KEY, found_by=["title"]
        )
        self.daily = UpsertTable(
            spark,
            f"{store_dir}/daily",
            "topic string, news_date date, n_titles bigint, sentiment double",
            TOPIC_DAY_KEYS,
        )

    def next_batch_id(self) -> int:
        """Return the next batch ID. `daily` is written last, so a batch missing from it must be reprocessed."""
        return self.daily.next_batch_id()

    def apply(self, articles: DataFrame, batch_id: int) -> None:
        """Upsert (topic, title, seen_at) rows: insert new titles and backdate existing ones that were seen earlier."""
        title_changes = materialize(
            self._changed_titles(materialize(get_first_seen_dates(articles)), batch_id)
        )
        self.titles.write(title_changes.drop("old_date"), batch_id)
        self.daily.write(self._changed_days(title_changes, batch_id), batch_id)

    def _changed_titles(self, incoming: DataFrame, batch_id: int) -> DataFrame:
        """Return new and backdated titles, reusing scores stored under any topic and classifying only the rest."""
        existing = self.titles.read(
            batch_id, matching=incoming.select("title").distinct()
        )
        if not self.titles.is_new(batch_id):
            existing = materialize(existing)
        existing_scores = existing.groupBy("title").agg(
            F.expr("min(sentiment) AS sentiment")
        )
        new_scores = score_titles(
            incoming.join(existing_scores, "title", "left_anti"), self._classifier
        )
        joined = incoming.join(
            existing.selectExpr(*STORY_KEY, "news_date AS old_date"), STORY_KEY, "left"
        )
        return with_sentiment(
            joined.filter("old_date IS NULL OR news_date < old_date"),
            existing_scores.union(new_scores),
        )

    def _changed_days(self, title_changes: DataFrame, batch_id: int) -> DataFrame:
        """Return updated daily aggregates, adding each title to its new date and retracting it from its old one."""
        delta_expr = "stack(2, news_date, 1L, old_date, -1L) AS (news_date, n_titles)"
        deltas = title_changes.selectExpr("topic", delta_expr, "sentiment").filter(
            "news_date IS NOT NULL"
        )
        return (
            deltas.unionByName(
                self.daily.read(
                    batch_id, matching=deltas.select(*TOPIC_DAY_KEYS).distinct()
                )
            )
            .groupBy(*TOPIC_DAY_KEYS)
            .agg(
                F.expr("sum(n_titles) AS n"),
                F.expr("sum(n_titles * sentiment) AS total"),
            )
            .selectExpr(
                *TOPIC_DAY_KEYS,
                "n AS n_titles",
                "try_divide(total, n) AS sentiment",
                "n = 0 AS is_deleted",
            )
        )
