"""Parse raw search responses, extract their articles, and find pending requests and coverage gaps."""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickertone.functions.json_repair import parse_with_repair
from tickertone.functions.times import parse_compact_timestamp
from tickertone.operators.intervals import (
    REQUEST_LIMIT,
    MIN_INTERVAL_SECONDS,
    TimeRange,
)
from tickertone.operators.search import build_search_expression
from tickertone.operators.skew import join_lookup
from tickertone.session import materialize

# Maps article fields in the response JSON to output column names.
ARTICLE_FIELDS = {
    "url": "link",
    "url_mobile": "mobile_link",
    "title": "title",
    "seendate": "seen_at",
    "socialimage": "image",
    "domain": "site",
    "language": "lang",
    "sourcecountry": "country",
}
SEARCH_KEYS = ["topic", "keywords", "lang_code"]
REQUEST_KEYS = [*SEARCH_KEYS, "strategy", "range_from", "range_to"]

_BODY_SCHEMA = (
    f"articles array<struct<{', '.join(f'{name}: string' for name in ARTICLE_FIELDS)}>>"
)

# Spark's JSON parser accepts some malformed input, such as trailing text. This pattern matches only strict
# JSON in the API's standard format, so matching bodies can be parsed in the JVM without Python repair.
_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_FIELD = f"{_STRING}{_SPACE}:{_SPACE}(?:{_STRING}|null){_SPACE}"
_ARTICLE = rf"\{{{_SPACE}(?:{_FIELD}(?:,{_SPACE}{_FIELD})*+)?\}}{_SPACE}"
_ARTICLE_LIST = rf"\[{_SPACE}(?:{_ARTICLE}(?:,{_SPACE}{_ARTICLE})*+)?\]{_SPACE}"
_STANDARD_BODY_PATTERN = (
    rf'^{_SPACE}\{{{_SPACE}(?:"articles"{_SPACE}:{_SPACE}{_ARTICLE_LIST})?\}}{_SPACE}\z'
)

# A recursive request that hits the result limit is split in half and resent, if its time range is long enough.
_NEEDS_SPLIT = f"""
    strategy = 'recursive' AND n_articles <=> {REQUEST_LIMIT}
    AND range_to >= range_from + INTERVAL {2 * MIN_INTERVAL_SECONDS} SECONDS"""


def _normalize_body(body: str) -> tuple[str, str | None]:
    status, payload = parse_with_repair(body)
    if payload is None:
        return status, None
    articles = payload["articles"] if isinstance(payload.get("articles"), list) else []
    return status, json.dumps(
        {"articles": [item if isinstance(item, dict) else {} for item in articles]}
    )


def _recover_bodies(bodies: pd.Series) -> pd.DataFrame:
    results = [
        (None, None) if body is None else _normalize_body(body) for body in bodies
    ]
    return pd.DataFrame(results, columns=["status", "body"])


def parse_responses(responses_df: DataFrame) -> DataFrame:
    """Add `status`, `articles` and `n_articles`. The last two are null if the status is 'rejected'."""
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each filter on its result.
    recover_udf = F.pandas_udf(
        _recover_bodies, "status string, body string"
    ).asNondeterministic()
    nonstandard_body = F.when(
        ~F.col("body").rlike(_STANDARD_BODY_PATTERN), F.col("body")
    )
    normalized_body = F.expr("if(recovered.status IS NULL, body, recovered.body)")
    return (
        responses_df.withColumn("recovered", recover_udf(nonstandard_body))
        .select(
            *responses_df.columns,
            F.expr(
                "coalesce(recovered.status, if(body IS NULL, 'rejected', 'clean')) AS status"
            ),
            F.from_json(normalized_body, _BODY_SCHEMA)["articles"].alias("articles"),
        )
        .withColumn(
            "n_articles",
            F.expr("if(status = 'rejected', NULL, coalesce(array_size(articles), 0))"),
        )
    )


def explode_responses(parsed_df: DataFrame) -> DataFrame:
    """Return one row per article, plus one row with `is_rejected` and the raw `body` per rejected response.

    Responses that need splitting are skipped, because the responses to their two halves supersede them.
    """
    articles_expr = f"CASE WHEN status = 'rejected' THEN array(NULL) WHEN NOT ({_NEEDS_SPLIT}) THEN articles END"
    return (
        parsed_df.selectExpr(
            "response_id",
            "topic",
            "status = 'rejected' AS is_rejected",
            "if(status = 'rejected', body, NULL) AS body",
            f"{articles_expr} AS articles",
        )
        .selectExpr(
            "response_id",
            "topic",
            "is_rejected",
            "body",
            "posexplode(articles) AS (position, item)",
        )
        .selectExpr(
            "response_id",
            "position + 1 AS article_no",
            "topic",
            *(f"item.{field} AS {column}" for field, column in ARTICLE_FIELDS.items()),
            "is_rejected",
            "body",
        )
        .withColumn("seen_at", parse_compact_timestamp("seen_at"))
    )


def extract_articles(parsed_df: DataFrame) -> DataFrame:
    """Extract articles from parsed responses in the archive schema, which stores `seen_at` as a string."""
    articles_df = (
        explode_responses(parsed_df)
        .where("NOT is_rejected")
        .drop("is_rejected", "body")
    )
    return articles_df.withColumn("seen_at", F.col("seen_at").cast("string"))


def find_pending_requests(parsed_df: DataFrame) -> DataFrame:
    """Find requests whose responses were all rejected, and halves of split requests that have no response."""
    midpoint = "timestamp_seconds(floor((unix_micros(range_from) + unix_micros(range_to)) / 2000000BD))"
    sent_request = (
        "struct(range_from, range_to, 1 AS n_sent, status != 'rejected' AS is_answered)"
    )
    first_half = (
        f"struct(range_from, {midpoint} AS range_to, 0 AS n_sent, false AS is_answered)"
    )
    second_half = (
        f"struct({midpoint} AS range_from, range_to, 0 AS n_sent, false AS is_answered)"
    )
    requests = f"inline(if({_NEEDS_SPLIT}, array({sent_request}, {first_half}, {second_half}), array({sent_request})))"
    return (
        parsed_df.selectExpr(*SEARCH_KEYS, "strategy", requests)
        .groupBy(*REQUEST_KEYS)
        .agg(
            F.expr("sum(n_sent) AS attempts"), F.expr("any(is_answered) AS is_answered")
        )
        .where("NOT is_answered")
        .selectExpr(
            *REQUEST_KEYS,
            "if(attempts = 0, 'missing_half', 'failed') AS reason",
            "attempts",
        )
    )


def build_backfill_requests(gaps_df: DataFrame) -> DataFrame:
    """Build a full-day request per day that overlaps a gap. Each is recursive, so it is split if it hits the limit."""
    return (
        gaps_df.selectExpr(
            *SEARCH_KEYS, "explode(sequence(date(gap_from), date(gap_to))) AS day"
        )
        .distinct()
        .select(
            *SEARCH_KEYS,
            F.lit("recursive").alias("strategy"),
            F.expr("timestamp(day) AS range_from"),
            F.expr("timestamp(day + 1) - INTERVAL 1 SECOND AS range_to"),
            build_search_expression().alias("search_text"),
        )
    )


def find_coverage_gaps(
    parsed_df: DataFrame, span: TimeRange, block_seconds: int = 1 << 18
) -> DataFrame:
    """For each search, find the whole-second intervals in `span` that no complete response covers.

    Ranges are grouped into time blocks by their start and merged within each block. The per-search window
    processes only one summary row per block, regardless of the number of responses.
    """
    clamped_start = (
        f"greatest(bigint(ceil(unix_micros(range_from) / 1000000BD)), {span.start})"
    )
    clamped_end = f"least(unix_seconds(range_to), {span.end})"
    # Add a sentinel range just after the span to close each search's trailing gap.
    sentinel = f"struct({span.end + 1}L AS starts, {span.end + 1}L AS ends)"
    covered_range = f"if(n_articles < {REQUEST_LIMIT}, struct({clamped_start} AS starts, {clamped_end} AS ends), NULL)"
    ranges_df = materialize(
        parsed_df.selectExpr(
            *SEARCH_KEYS, f"inline(array({covered_range}, {sentinel}))"
        )
        .where("starts <= ends")
        .groupBy(*SEARCH_KEYS, "starts")
        .agg(
            F.expr("max(ends) AS ends"),
            F.expr(f"(starts - {span.start}) div {block_seconds} AS block"),
        )
    )

    def max_prior_end(*partition_cols: str, order_col: str):
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max("ends").over(window)

    blocks_df = ranges_df.groupBy(*SEARCH_KEYS, "block").agg(
        F.expr("max(ends) AS ends")
    )
    prior_df = blocks_df.select(
        *SEARCH_KEYS,
        "block",
        max_prior_end(*SEARCH_KEYS, order_col="block").alias("carried"),
    )
    return (
        join_lookup(ranges_df, prior_df, [*SEARCH_KEYS, "block"])
        .withColumn("reached", max_prior_end(*SEARCH_KEYS, "block", order_col="starts"))
        .withColumn(
            "uncovered", F.expr(f"greatest(carried + 1, reached + 1, {span.start})")
        )
        .where("uncovered < starts")
        .selectExpr(
            *SEARCH_KEYS,
            "timestamp_seconds(uncovered) AS gap_from",
            "timestamp_seconds(starts - 1) AS gap_to",
            "starts - uncovered AS n_seconds",
        )
    )
