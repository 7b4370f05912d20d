"""Test URL parsing, rule matching, features, and classifier accuracy on held-out URLs. All URLs are synthetic."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, get_executed_plan
from tickertone.llm.queries import URL_RULES
from tickertone.llm.urls import with_url_features, classify_urls


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id bigint, url string")
    )


def test_longest_matching_rule_takes_precedence(spark, no_broadcasts):
    cases = {
        "https://WWW.Example.ORG/es/1?x=/en/": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/17#top": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "://É.com/fr/http://a.com/de/\n": (
            "É.com",
            "/fr/http://a.com/de/\n",
            "com/fr/",
            "allow",
        ),
        "x://com/de/"
        + "9" * 100_000: ("com", "/de/" + "9" * 100_000, "com/de/", "block"),
        "http://example.org?/es/": ("example.org", "", None, None),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, None),
        "example.org/es/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    rows = [*enumerate(cases), (0, next(iter(cases))), (None, None)]
    classified = classify_urls(make_pages_df(spark, rows), URL_RULES, n_trees=1)
    rule_matches = classified.selectExpr(
        "page_id", "host", "path", "rule", "nvl2(rule, verdict, NULL)"
    )
    assert_same_rows(rule_matches, [(page_id, *cases[url]) for page_id, url in rows])
    assert {row.verdict for row in classified.collect()} == {"allow", "block"}
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(classified))


def test_extracts_url_features(spark):
    url = "http://a-b.shop.com/x/12.html?p=1&q&&r=3#s=4&t"
    row = (
        with_url_features(make_pages_df(spark, [(1, url)]).select("url"))
        .first()
        .asDict()
    )
    char_probabilities = [count / len(url) for count in Counter(url).values()]
    assert row.pop("entropy") == pytest.approx(
        -sum(p * math.log2(p) for p in char_probabilities)
    )
    assert list(row.values()) == [
        *(url, "a-b.shop.com", "/x/12.html"),
        *(len(url), 12, 10, 3, 2, 1, 5 / len(url), 3),
        *("com", "shop.com", "html"),
    ]


def test_classifier_learns_feature_interactions(spark):
    rng = random.Random(1)

    def make_example() -> tuple[str, str]:
        suffix = rng.choice(["com", "org", "biz"])
        depth = rng.randint(1, 6)
        n_parameters = rng.randrange(5)
        url = f"http://{'h' * rng.randint(3, 30)}.site.{suffix}{'/p' * depth}?{'&'.join(['k=v'] * n_parameters)}"
        return url, (
            "block" if suffix == "biz" or (depth > 3 and n_parameters > 1) else "allow"
        )

    train_set = [make_example() for _ in range(600)]
    test_set = [make_example() for _ in range(300)]
    labelled = spark.createDataFrame(
        [*train_set, (None, "allow"), ("http://a", None)], "url string, verdict string"
    )
    classified = classify_urls(
        make_pages_df(spark, [(n, url) for n, (url, _) in enumerate(test_set)]),
        [],
        labelled,
        n_trees=3,
    )
    assert sum(
        row.verdict == test_set[row.page_id][1] for row in classified.collect()
    ) >= 0.97 * len(test_set)


@pytest.mark.parametrize("rows", [[], [(1, "http://a.net/")]])
def test_allows_all_urls_without_training_data(spark, rows):
    classified = classify_urls(make_pages_df(spark, rows), URL_RULES, n_trees=2)
    assert [row.verdict for row in classified.collect()] == ["allow"] * len(rows)
