"""Test that source mixing meets word count targets, assigns contiguous slots, and outputs the sampled words."""

from __future__ import annotations

from collections import Counter

import pytest

from tests.llm.corpora import (
    deduplicate_rows_by_id,
    documents,
    make_edge_case_rows,
    words,
)
from tests.support import assert_same_rows, data_dir
from tickertone.llm import mixing, queries
from tickertone.llm.mixing import mix_sources


def compute_expected_targets(
    sizes: dict, weights: dict, volume: float, max_epochs: int
) -> dict:
    capped = {}
    while True:
        remaining, uncapped = (
            volume * sum(sizes.values()) - sum(capped.values()),
            sizes.keys() - capped.keys(),
        )
        shares = {
            source: remaining
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        newly_capped = {
            source: max_epochs * sizes[source]
            for source in uncapped
            if shares[source] > max_epochs * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def assert_meets_standard_targets(result: list, rows_by_id: dict[int, tuple]) -> None:
    sizes, sampled_sizes = Counter(), Counter()
    for row in result:
        sizes[rows_by_id[row.doc_id][3]] += len(words(rows_by_id[row.doc_id][1]))
        sampled_sizes[rows_by_id[row.doc_id][3]] += row.taken
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_expected_targets(
        sizes,
        {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)},
        1.5,
        2,
    )
    assert sorted(row.doc_id for row in result) == sorted(rows_by_id)
    for row in result:
        _, text, _, source = rows_by_id[row.doc_id]
        assert (row["size"], row.source_size) == (len(words(text)), sizes[source])
        assert (
            row.target == pytest.approx(targets[source])
            and abs(sampled_sizes[source] - row.target) <= 0.5
        )
        assert 0 <= row.taken <= 2 * row["size"]


def test_sample_data_meets_targets(spark):
    sf_dir = data_dir("sf0.001")
    rows = spark.read.parquet(f"{sf_dir}/documents.parquet").drop("n_chars").collect()
    assert_meets_standard_targets(
        queries.source_mix(spark, sf_dir).collect(), deduplicate_rows_by_id(rows)
    )


def test_edge_case_rows_meet_targets(spark, tmp_path, no_broadcasts):
    documents(spark, make_edge_case_rows()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert_meets_standard_targets(
        queries.source_mix(spark, str(tmp_path)).collect(),
        deduplicate_rows_by_id(make_edge_case_rows()),
    )


def test_mix_is_deterministic_and_fills_shards_with_mixed_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "FAN_OUT", 3)
    sources = ["a", "a", "b", None, "unweighted"]
    rows = [
        (
            n,
            "\n".join(f"{n}:{position}" for position in range(n % 37)),
            "en",
            sources[n % 5],
        )
        for n in range(400)
    ]
    docs = documents(spark, rows)
    weights = spark.createDataFrame(
        [("a", 3.0), ("b", 1.0), (None, 0.5)], "source string, weight double"
    )
    options = {"volume": 1.0, "max_epochs": 2, "block_words": 8, "shard_blocks": 90}
    mix = mix_sources(docs, weights, **options)
    assert_same_rows(
        mix.spans, mix_sources(docs.repartition(3), weights, **options).spans
    )

    blocks = mix.blocks(docs).orderBy("shard", "slot").collect()
    assert [(row.shard, row.slot) for row in blocks] == [
        divmod(index, 90) for index in range(len(blocks))
    ]
    assert sum(len(row.words) != 8 for row in blocks) <= 6
    assert all(
        sources[int(word.split(":")[0]) % 5] == row.source
        for row in blocks
        for word in row.words
    )
    source_a_counts = Counter(
        row.shard for row in blocks[: len(blocks) // 90 * 90] if row.source == "a"
    )
    assert len(set(source_a_counts.values())) > 1 and all(
        40 < count < 80 for count in source_a_counts.values()
    )

    word_counts = Counter(word for row in blocks for word in row.words)
    sampled = mix.taken_documents(docs).collect()
    assert max(word_counts.values()) == 2 and word_counts == Counter(
        word for row in sampled for word in words(row.text)
    )
    assert {row.source for row in sampled} == {"a", "b", None} and {
        row["size"] for row in sampled
    } == {"extra"}


def test_empty_input_returns_no_rows(spark):
    mix = queries.build_standard_mix(documents(spark, []))
    assert mix.spans.collect() == mix.documents.collect() == []
