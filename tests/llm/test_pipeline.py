"""Test pipeline stage chaining and scratch table cleanup."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    token_ids,
    with_conflicting_columns,
    words,
)
from tickertone.llm.scratch import ScratchSpace, persist_table


def write_tables(spark, output_dir: Path, rows: list[tuple], trusted_ids: range) -> str:
    documents(spark, rows).withColumn("n_chars", F.length("text")).write.parquet(
        str(output_dir / "documents.parquet")
    )
    labels = spark.createDataFrame(
        [(doc_id, 1, 0) for doc_id in trusted_ids],
        "doc_id bigint, quality int, toxic int",
    )
    labels.write.parquet(str(output_dir / "labels.parquet"))
    return str(output_dir)


def test_stages_remove_injected_noise_and_duplicates(spark, tmp_path):
    clean = {
        doc_id: generate_text(doc_id + 10, 150, n_distinct=300) for doc_id in range(60)
    }
    passage = " ".join(words(clean[3])[20:80])
    injected = {
        100: "zz!! " * 90,
        101: clean[1],
        102: f"{clean[2]} w0",
        103: f"{generate_text(99, 90, 300)}\n{passage}",
    }
    rows = [
        (doc_id, text, "en", "abc"[doc_id % 3])
        for doc_id, text in (clean | injected).items()
    ]
    sf_dir = write_tables(spark, tmp_path, rows, range(40))
    edge_case_docs = documents(spark, make_edge_case_rows()).withColumn(
        "n_chars", F.lit(None).cast("bigint")
    )

    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    outputs = []
    for _, stage in corpus_pipeline.STAGES:
        result = persist_table(
            stage(
                spark,
                with_conflicting_columns(docs).unionByName(edge_case_docs),
                sf_dir,
            )
        )
        docs = result.filter("doc_id BETWEEN 0 AND 200")
        outputs.append(docs.collect())
        assert (
            stage is corpus_pipeline.pack
            or result.columns == corpus_pipeline.DOCUMENT_COLUMNS
        )
    filtered, near_deduped, substring_deduped, mixed, packed = outputs

    assert {row.doc_id for row in filtered} == {*clean, 101, 102, 103}
    assert {row.doc_id for row in near_deduped} == {*clean, 103}
    assert {row.doc_id: row.text for row in substring_deduped} == clean | {
        103: injected[103].removesuffix(passage)
    }
    assert all(row.n_chars == len(row.text) for row in substring_deduped + mixed)
    assert max(Counter(row.doc_id for row in mixed).values()) == 2
    packed_token_counts = Counter(
        (row.doc_id, token) for row in packed for token in np.frombuffer(row.ids, "<u4")
    )
    assert packed_token_counts == Counter(
        (row.doc_id, token) for row in mixed for token in token_ids(row.text)
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, [], range(0))
        ).collect()
        == []
    )


def test_scratch_space_cleans_up_only_its_own_tables(spark):
    tables_before = spark.catalog.listTables()
    with ScratchSpace(spark) as scratch:
        temp_tables = [
            scratch.store(spark.range(5)),
            scratch.store_by(spark.range(5), "id", 2),
        ]
        persisted = persist_table(temp_tables[0].join(temp_tables[1], "id"))
        files = [
            Path(path.removeprefix("file:"))
            for table in temp_tables
            for path in table.inputFiles()
        ]
        assert all(path.exists() for path in files)
    assert not any(path.exists() for path in files)
    assert persisted.count() == 5 and spark.catalog.listTables() == tables_before
