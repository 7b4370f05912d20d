"""Test that shards are balanced by bytes, tokens and rows, and that identical texts share a shard."""

from __future__ import annotations

import random
import zlib

import pandas as pd
import pyarrow.parquet as pq

from tests.llm.corpora import documents, make_edge_case_rows, generate_text, token_ids
from tests.support import assert_same_rows, data_dir
from tickertone.llm import queries, sharding
from tickertone.llm.corpus import read_table
from tickertone.llm.sharding import assign_shards, write_shards
from tickertone.llm.tokens import Vocabulary


def collect_shard_assignments(
    spark, rows: list[tuple], n_shards: int, **options
) -> pd.DataFrame:
    docs = documents(spark, rows).selectExpr("*", "coalesce(text, '') AS copy")
    result = assign_shards(docs, Vocabulary.word_bpe(), n_shards, **options).toPandas()
    assert (
        len(result) == len(rows)
        and (result.groupby("copy")["shard"].nunique() == 1).all()
    )
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in result.groupby("shard")["slot"]
    )
    return result


def load_imbalance(loads: pd.Series) -> float:
    return (loads.max() - loads.min()) / loads.mean()


def test_balances_bytes_tokens_and_rows_across_tiers_and_lanes(spark, monkeypatch):
    monkeypatch.setattr(sharding, "TIER_RATIO", 16)
    rng = random.Random(1)
    # Digits produce many tokens per byte, while a long word produces few.
    rows = [
        (
            n,
            f"{n} "
            + rng.choice(["1", "international "]) * int(rng.lognormvariate(3, 1)),
        )
        for n in range(4000)
    ]
    shards = collect_shard_assignments(spark, rows, 6, lane_groups=700).groupby("shard")
    assert shards.ngroups == 6 and load_imbalance(shards["size"].sum()) < 0.005
    assert (
        load_imbalance(shards["n_tokens"].sum()) < 0.03
        and load_imbalance(shards.size()) < 0.03
    )


def test_balances_bytes_with_skewed_group(spark, no_broadcasts):
    rows = [
        (
            doc_id,
            (
                generate_text(doc_id, 5 + doc_id % 60, n_distinct=50)
                if doc_id % 3
                else None
            ),
        )
        for doc_id in range(900)
    ]
    assert (
        load_imbalance(
            collect_shard_assignments(spark, rows, 6).groupby("shard")["size"].sum()
        )
        < 0.02
    )


def test_handles_edge_case_rows_and_oversized_document(spark):
    rows = make_edge_case_rows() + [
        (doc_id, generate_text(doc_id + 10, 20 + doc_id % 50)) for doc_id in range(300)
    ]
    result = collect_shard_assignments(spark, rows, 5)
    assert list(result["n_tokens"]) == [len(token_ids(text)) for text in result["copy"]]
    sizes = result.groupby("shard")["size"].agg(["sum", "count"]).sort_values("sum")
    assert (
        sizes["count"].iloc[-1] == 1 and load_imbalance(sizes["sum"].iloc[:-1]) < 0.02
    )


def test_sample_data_has_expected_sizes_checksums_and_shard_files(spark, tmp_path):
    sf_dir = data_dir("sf0.01")
    result = queries.balanced_shards(spark, sf_dir)
    texts = read_table(spark, sf_dir, "documents").select("doc_id", "text").collect()
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()), "bytes", None)
        for doc_id, text in texts
    ]
    assert_same_rows(
        result.select("doc_id", "size", "text_crc32", "law", "grown_shard"), expected
    )

    write_shards(result, str(tmp_path / "out"))
    shard_dfs = [
        pq.read_table(sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))).to_pandas()
        for shard in range(24)
    ]
    assert all(list(df["slot"]) == list(range(len(df))) for df in shard_dfs)
    assert load_imbalance(pd.Series([df["size"].sum() for df in shard_dfs])) < 0.01


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), Vocabulary.word_bpe(), 3).collect() == []
