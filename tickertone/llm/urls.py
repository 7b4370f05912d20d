"""Filter URLs with allow/block rules, falling back to boosted trees on URL features when no rule matches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickertone.llm.scratch import ScratchSpace, persist_table
from tickertone.llm.trees import BoostedTrees
from tickertone.operators.skew import Lookup

# Pseudo-count used to smooth each suffix's block rate toward 0.5.
SUFFIX_PRIOR = 20

_CHARACTER_SHARE = "(length(text) - length(replace(text, letter))) / length(text)"

LEXICAL_FEATURES = {
    "url_length": "length(text)",
    "host_length": "length(host)",
    "path_length": "length(path)",
    "host_depth": "regexp_count(host, '[^.]+')",
    "path_depth": "regexp_count(path, '[^/]+')",
    "host_hyphens": "regexp_count(host, '-')",
    "digit_ratio": "regexp_count(text, '[0-9]') / greatest(length(text), 1)",
    "entropy": f"""aggregate(
        transform(array_remove(array_distinct(split(text, '')), ''), letter -> {_CHARACTER_SHARE}),
        0D, (bits, share) -> bits - coalesce(share * log2(share), 0))""",
    "n_parameters": "regexp_count(regexp_extract(text, '^[^?#]*[?]([^#]*)'), '[^&]+')",
}

SUFFIX_EXPRESSIONS = {
    "top_level": "substring_index(host, '.', -1)",
    "domain": "substring_index(host, '.', -2)",
    "extension": "regexp_extract(substring_index(path, '/', -1), '[.]([^.]*)$')",
}


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlClassifier:
    """A boosted-tree model, plus a lookup of label counts and block rates for each suffix type."""

    suffixes: dict[str, Lookup]
    model: BoostedTrees

    @classmethod
    def fit(cls, labelled: DataFrame, n_trees: int, depth: int) -> UrlClassifier:
        """Fit on the output of `with_url_features` plus a boolean `label` column, where true means block."""
        suffixes = {
            kind: Lookup.of(
                labelled.groupBy(kind).agg(
                    F.expr(f"count(*) AS {kind}_count"),
                    F.expr(
                        f"(count_if(label) + {SUFFIX_PRIOR} / 2) / (count(*) + {SUFFIX_PRIOR}) AS {kind}_rate"
                    ),
                )
            )
            for kind in SUFFIX_EXPRESSIONS
        }
        features = [
            *LEXICAL_FEATURES,
            *(
                f"{kind}_{metric}"
                for kind in SUFFIX_EXPRESSIONS
                for metric in ("count", "rate")
            ),
        ]
        train_df = _with_suffix_statistics(labelled, suffixes)
        return cls(
            suffixes, BoostedTrees.fit(train_df, features, n_trees=n_trees, depth=depth)
        )

    def score(self, features_df: DataFrame) -> DataFrame:
        """Add `block_probability` to the output of `with_url_features`."""
        return self.model.with_probability(
            _with_suffix_statistics(features_df, self.suffixes), "block_probability"
        )


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    examples: DataFrame | None = None,
    *,
    n_trees: int = 12,
    depth: int = 3,
) -> DataFrame:
    """Classify each (page_id, url) row and return (page_id, host, path, rule, verdict, block_probability).

    The longest matching rule sets the verdict, with ties broken by rule order. Unmatched URLs are blocked if their
    predicted probability exceeds 0.5. The model is trained on all rule-matched URLs and on the optional `examples`
    (url, verdict). With no training data, it allows everything.

    The host is parsed after the first `://`, with A-Z lowercased. A URL that is null or has no `://` gets an empty
    host and path, and falls back to the model. Every row is classified, even if its id is null or duplicated. Other
    columns are ignored. Empty input produces empty output.
    """
    features_df = persist_table(
        with_url_features(pages.select("page_id", "url"))
        .withColumn("ruling", _match_rules(rules))
        .drop("url")
    )
    labelled = features_df.withColumn("verdict", F.col("ruling.verdict"))
    with ScratchSpace(pages.sparkSession) as scratch:
        if examples is not None:
            example_features = scratch.store(
                with_url_features(examples.select("url", "verdict"))
            )
            labelled = labelled.unionByName(example_features, allowMissingColumns=True)
        labelled = labelled.filter("verdict IN ('allow', 'block')").withColumn(
            "label", F.col("verdict") == "block"
        )
        classifier = UrlClassifier.fit(labelled, n_trees, depth)
    verdict_sql = "coalesce(ruling.verdict, if(block_probability > 0.5, 'block', 'allow')) AS verdict"
    scored = classifier.score(features_df)
    return scored.selectExpr(
        "page_id", "host", "path", "ruling.rule", verdict_sql, "block_probability"
    )


def with_url_features(df: DataFrame) -> DataFrame:
    """Add `host`, `path`, lexical feature and suffix columns derived from the `url` column."""
    text, pattern = F.coalesce("url", F.lit("")), "://([^/?#]*)([^?#]*)"
    host = F.translate(
        F.regexp_extract(text, pattern, 1), ascii_uppercase, ascii_lowercase
    )
    parsed = df.withColumns(
        {"text": text, "host": host, "path": F.regexp_extract(text, pattern, 2)}
    )
    return parsed.withColumns(
        {
            name: F.expr(sql)
            for name, sql in (LEXICAL_FEATURES | SUFFIX_EXPRESSIONS).items()
        }
    ).drop("text")


def _match_rules(rules: Sequence[UrlRule]) -> Column:
    match_exprs = [
        F.when(
            F.concat(F.lit("."), "host").endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _with_suffix_statistics(df: DataFrame, suffixes: dict[str, Lookup]) -> DataFrame:
    for kind, statistics in suffixes.items():
        df = statistics.join_to(df, [kind], "left").fillna(
            {f"{kind}_count": 0, f"{kind}_rate": 0.5}
        )
    return df
