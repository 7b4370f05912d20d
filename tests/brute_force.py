"""Pure Python reference implementations for results that cannot be expressed in SQL."""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import datetime, timedelta
from functools import cache
from statistics import fmean

import regex

from tests.support import load_rows, collect_rows
from tickertone.sources.schemas import ARTICLES, SEARCH_RESPONSES, WORD_WEIGHTS

JSON_OBJECT_PATTERN = regex.compile(
    r"""(?(DEFINE)
        (?<s>[ \t\r\n]*)
        (?<text>"(?:[^"\\\x00-\x1f]|\\\\)*")
        (?<number>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)
        (?<value>(?&s)(?:(?&text)|(?&number)|true|false|null|(?&object)|(?&array))(?&s))
        (?<member>(?&s)(?&text)(?&s):(?&value))
        (?<array>\[(?:(?&value)(?:,(?&value))*|(?&s))\])
        (?<object>\{(?:(?&member)(?:,(?&member))*|(?&s))\})
    )(?&s)(?&object)(?&s)""",
    regex.VERBOSE,
)


def extract_topic(file_name: str) -> str:
    return [*file_name.removesuffix(".csv").split("_"), ""][1]


def parse_time_strict(
    text: str | None, fmt: str = "%Y-%m-%d %H:%M:%S"
) -> datetime | None:
    try:
        timestamp = datetime.strptime(text or "", fmt)
    except ValueError:
        return None
    return timestamp if timestamp.strftime(fmt) == text else None


@cache
def _extend_json_skeleton(outline: str, character: str) -> str | None:
    """Return the JSON skeleton after appending `character`, or None if the grammar does not allow it there.

    The skeleton omits string contents and repeated members to stay short.
    """
    if not JSON_OBJECT_PATTERN.fullmatch(outline + character, partial=True):
        return None
    if outline.count('"') % 2 and character != '"':
        return outline
    return regex.sub(
        r',\s*(""\s*:\s*""|\{\s*""\s*:\s*""\s*\})\Z', "", outline + character
    )


def _parse_json_object(text: str) -> dict | None:
    try:
        parsed = json.loads(text, parse_int=str, parse_float=str, parse_constant=int)
    except (ValueError, RecursionError):
        return None
    return parsed if isinstance(parsed, dict) else None


@cache
def read_body(body: str) -> tuple[str, dict | None]:
    if (parsed := _parse_json_object(body)) is not None:
        return "clean", parsed
    body = body.replace("\\", "\\\\").replace("\n", "")
    if (parsed := _parse_json_object(body)) is not None:
        return "cleaned", parsed
    valid_chars, skeleton = [], ""
    for character in body:
        if (next_skeleton := _extend_json_skeleton(skeleton, character)) is not None:
            valid_chars.append(character)
            skeleton = next_skeleton
    parsed = _parse_json_object("".join(valid_chars))
    return "rejected" if parsed is None else "repaired", parsed


def load_responses(input_dir: str) -> list[dict]:
    rows = load_rows(input_dir, SEARCH_RESPONSES).to_pylist()
    for row in rows:
        row["status"], parsed = read_body(row["body"] or "")
        row["articles"] = row["n_articles"] = None
        if parsed is not None:
            row["articles"] = (
                parsed["articles"] if isinstance(parsed.get("articles"), list) else []
            )
            row["n_articles"] = len(row["articles"])
        is_long_range = row["range_to"] - row["range_from"] >= timedelta(hours=1)
        row["is_full"] = (
            row["strategy"] == "recursive"
            and row["n_articles"] == 250
            and is_long_range
        )
    return rows


def ingested_articles(input_dir: str) -> list[tuple]:
    articles = []
    for row in load_responses(input_dir):
        for position, item in enumerate(
            [] if row["is_full"] else row["articles"] or [], 1
        ):
            get = (item if isinstance(item, dict) else {}).get
            seen_at = parse_time_strict(get("seendate"), "%Y%m%dT%H%M%SZ")
            leading_fields = (
                row["response_id"],
                position,
                row["topic"],
                get("url"),
                get("url_mobile"),
                get("title"),
            )
            trailing_fields = (
                get("socialimage"),
                get("domain"),
                get("language"),
                get("sourcecountry"),
            )
            articles.append(
                (*leading_fields, seen_at and str(seen_at), *trailing_fields)
            )
    return articles


def load_archive_records(input_dir: str) -> list[tuple]:
    """Return (topic, title, timestamp) for every archived article."""
    rows = load_rows(input_dir, ARTICLES).to_pylist()
    return [
        (
            extract_topic(row["file_name"]),
            row["title"],
            parse_time_strict(row["seen_at"]),
        )
        for row in rows
    ]


def load_sentiment_scorer(input_dir: str) -> Callable[[str], float]:
    weights = dict(collect_rows(load_rows(input_dir, WORD_WEIGHTS)))

    def score_title(title: str) -> float:
        z = sum(
            weights.get(word.lower(), 0) for word in regex.findall(r"\p{L}+", title)
        )
        return 1 / (1 + math.exp(-max(-10, min(10, z))))

    return score_title


def daily_sentiment(
    records: Iterable[tuple], scorer: Callable[[str], float]
) -> dict[tuple, tuple[int, float]]:
    """Map each (topic, day) to the count and mean score of the titles first seen on that day."""
    first_seen, daily_scores = {}, defaultdict(list)
    for topic, title, timestamp in records:
        if title is not None and timestamp is not None:
            first_seen[topic, title] = min(
                timestamp, first_seen.get((topic, title), timestamp)
            )
    for (topic, title), timestamp in first_seen.items():
        daily_scores[topic, timestamp.date()].append(scorer(title))
    return {key: (len(scores), fmean(scores)) for key, scores in daily_scores.items()}
