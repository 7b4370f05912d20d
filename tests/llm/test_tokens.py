"""Test exact round trips for sequence packing and binary shards, along with the underlying ordering logic."""

from __future__ import annotations

import os
import random
import string
import zlib
from collections import Counter
from itertools import groupby
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpora import documents, make_edge_case_rows, generate_text, token_ids
from tests.support import assert_same_rows, data_dir
from tickertone import cli
from tickertone.llm import queries, tokens
from tickertone.llm.corpus import read_table
from tickertone.llm.ordering import with_shuffled_offsets, permute
from tickertone.llm.packing import pack_sequences
from tickertone.llm.tokens import Vocabulary, tokenize
from tickertone.llm.training_order import read_sequences, write_training_order


@settings(deadline=None)
@given(st.integers(0, 3000), st.integers(-(2**63), 2**63 - 1))
def test_cycle_walking_produces_permutation(size, key):
    assert sorted(permute(np.arange(size + 2), size, key)) == list(range(size + 2))


def test_permutation_is_key_dependent_and_well_shuffled():
    index = np.arange(5000)
    permutation_a, permutation_b = (permute(index, 5000, key) for key in (0, 1))
    assert (permutation_a == permutation_b).mean() < 0.01 and abs(
        np.corrcoef(index, permutation_a)[0, 1]
    ) < 0.05
    assert 10**13 < permute(index, 10**15, 0).mean() < 10**15


def test_offsets_are_contiguous_and_independent_of_partitioning(spark, no_broadcasts):
    df = spark.range(500).selectExpr(
        "id", "nullif(least(id % 9, 2), 0) AS team", "id % 4 AS size"
    )
    result, repartitioned_result = (
        with_shuffled_offsets(
            input_df,
            "start",
            line=F.col("team"),
            length=F.col("size"),
            identity=["id"],
            seed=1,
        )
        for input_df in (df, df.repartition(7))
    )
    assert_same_rows(result, repartitioned_result)
    for _, group_rows in groupby(
        result.orderBy("team").collect(), lambda row: row.team
    ):
        positions = sorted(
            row.start + offset for row in group_rows for offset in range(row["size"])
        )
        assert positions == list(range(len(positions)))


@pytest.mark.parametrize("by_word", [True, False])
def test_token_ids_match_full_text_encoding(spark, many_blocks, monkeypatch, by_word):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 1000)
    byte_level = Vocabulary(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json", end_id=50256
    )
    # Synthetic text with characters that combine, expand or become whitespace when normalized.
    fragments = [*"aeJİßΣ1'.  \n😀", "'s", "<|endoftext|>"]
    fragments += "\u0301\u030c\u0323\u0344\u0958\u1100\u1161\u11a8\u2000\u212b\x85\xa0"
    rng = random.Random(1)
    vocabulary = Vocabulary.word_bpe() if by_word else byte_level
    rows = make_edge_case_rows() + [
        (doc_id, "".join(rng.choices(fragments, k=30))) for doc_id in range(2000)
    ]
    result = tokenize(
        documents(spark, rows), vocabulary, vocabulary.id_bytes()
    ).collect()
    assert [np.frombuffer(row.ids, "<u2").tolist() for row in result] == [
        token_ids(row[1], vocabulary) for row in rows
    ]


def make_encoder(vocabulary: Vocabulary) -> tokens._Encoder:
    return tokens._Encoder(
        Path(vocabulary.path).read_text("utf-8"), vocabulary, id_bytes=4
    )


def encode_texts(
    encoder: tokens._Encoder, texts: list[str] | list[bytes]
) -> list[list[int]]:
    buffers = encoder.encode(pa.array(texts, pa.binary()).view(pa.string())).to_pylist()
    return [np.frombuffer(buffer, "<u4").tolist() for buffer in buffers]


def test_word_is_cached_once_regardless_of_case_and_trailing_punctuation():
    stems = [
        prefix + suffix
        for prefix in ("market", "über", "рынок", "τιμη")
        for suffix in string.ascii_lowercase
    ]
    punctuation = ["", ",", ".", "?!", '")']
    encoder = make_encoder(Vocabulary.word_bpe())
    for convert_case in (str.lower, str.title, str.upper):
        texts = [
            " ".join(convert_case(stem) + mark for stem in stems)
            for mark in punctuation
        ]
        assert encode_texts(encoder, texts) == [token_ids(text) for text in texts]
    assert len(encoder._known) == len(stems) + len(punctuation)


@pytest.mark.parametrize("in_parts", [True, False])
def test_unicode_token_ids_are_correct_after_cache_overflow(monkeypatch, in_parts):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 1000)
    vocabulary = Vocabulary.word_bpe()
    encoder = make_encoder(
        vocabulary
        if in_parts
        else Vocabulary(vocabulary.path, vocabulary.end_id, by_word=True)
    )
    for template in (
        "{0}",
        "J{0}",
        "{0}J",
        "A{0}.",
        "{0}{0}'",
        "a'{0}",
        "a.{0}",
        "{0}\u030c,",
        "{0}<|ENDOFTEXT|>",
    ):
        texts = [template.format(chr(code_point)) for code_point in range(0x1000)]
        assert encode_texts(encoder, texts) == [token_ids(text) for text in texts]


def test_encodes_blank_text_and_invalid_utf8():
    encoder = make_encoder(Vocabulary.word_bpe())
    # The last two inputs are synthetic and intentionally invalid UTF-8.
    for text in (
        b"",
        b" ",
        b"!",
        b"Word",
        b"Caf\xe9, Caf\xc3 Caf\xc3\xa9,",
        b"\xff A\xc1\x81. a\xed\xa0\x80!",
    ):
        assert encode_texts(encoder, [text]) == [
            token_ids(text.decode(errors="replace"))
        ]


def split_into_binary_pieces(
    doc_id: int | None, text: str | None, max_length: int
) -> list[tuple]:
    ids, start, sequences = token_ids(text), 0, []
    while start < len(ids):
        length = min(max_length, 2 ** ((len(ids) - start).bit_length() - 1))
        sequences.append(
            (
                doc_id,
                start,
                length,
                len(ids),
                np.array(ids[start : start + length], "<u4").tobytes(),
            )
        )
        start += length
    return sequences


def test_packs_power_of_two_sequences_bucketed_by_length(spark):
    rows = make_edge_case_rows() + [
        (count, "a " * count) for count in (62, 63, 64, 127, 128)
    ]
    packed = pack_sequences(
        documents(spark, rows), Vocabulary.word_bpe(), max_length=64
    ).orderBy("sequence_id")
    assert_same_rows(
        packed.drop("sequence_id"),
        [seq for row in rows for seq in split_into_binary_pieces(*row[:2], 64)],
    )
    sequence_ids, lengths = zip(*packed.select("sequence_id", "length").collect())
    assert list(sequence_ids) == list(range(len(sequence_ids))) and list(
        lengths
    ) == sorted(lengths, reverse=True)


def test_packed_sample_checksums_match_token_ids(spark):
    sf_dir = data_dir("sf0.001")
    texts = read_table(spark, sf_dir, "documents").select("doc_id", "text").collect()
    sequences = [seq for row in texts for seq in split_into_binary_pieces(*row, 4096)]
    expected = [
        (doc_id, start, length, zlib.crc32(ids), total, 0)
        for doc_id, start, length, total, ids in sequences
    ]
    assert_same_rows(
        queries.packed_sequences(spark, sf_dir).drop("sequence_id"), expected
    )


def test_rejects_non_power_of_two_max_length(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack_sequences(documents(spark, []), Vocabulary.word_bpe(), max_length=100)


def test_shards_round_trip_and_resume_from_any_slot(spark, tmp_path):
    rows = make_edge_case_rows() + [
        (doc_id, generate_text(doc_id, doc_id)) for doc_id in range(50)
    ]
    docs = documents(spark, rows)
    output_dir = str(tmp_path / "first run")
    options = {"sequence_length": 100, "shard_sequences": 300, "key": 5}
    index = (
        write_training_order(docs, Vocabulary.word_bpe(), output_dir, **options)
        .orderBy("slot")
        .collect()
    )
    records = list(read_sequences(output_dir))

    assert [(row.slot, row.shard, row.byte_offset, row.crc32) for row in index] == [
        (slot, slot // 300, slot % 300 * 200, zlib.crc32(record))
        for slot, record in enumerate(records)
    ]
    in_stream_order = sorted(index, key=lambda row: row.sequence)
    assert [row.slot for row in in_stream_order] == permute(
        np.arange(len(index)), len(index), 5
    ).tolist()
    stream = np.concatenate(
        [records[row.slot][: row.n_tokens] for row in in_stream_order]
    )
    doc_tokens = np.split(stream, np.flatnonzero(stream == 2)[:-1] + 1)
    assert Counter(tuple(ids) for ids in doc_tokens) == Counter(
        tuple(token_ids(row[1])) for row in rows
    )
    for slot in (1, 299, 300, len(records) - 1, len(records), len(records) + 1):
        assert np.array_equal(list(read_sequences(output_dir, slot)), records[slot:])

    with pytest.raises(FileExistsError):
        write_training_order(docs, Vocabulary.word_bpe(), output_dir)
    write_training_order(
        docs.repartition(3),
        Vocabulary.word_bpe(),
        str(tmp_path / "again"),
        passes=1,
        **options,
    )
    assert np.array_equal(list(read_sequences(str(tmp_path / "again"))), records)


def test_cli_writes_sample_data_as_shards(spark, tmp_path):
    sf_dir = data_dir("sf0.001")
    cli.run(
        spark,
        cli.build_parser(queries.JOBS).parse_args(
            ["training_order", "-i", sf_dir, "-o", str(tmp_path)]
        ),
    )
    rows = read_table(spark, sf_dir, "documents").collect()
    expected = Counter(token for row in rows for token in token_ids(row.text))
    expected[2] += -expected.total() % 2048
    assert Counter(np.concatenate(list(read_sequences(str(tmp_path))))) == expected


def test_empty_input_returns_no_rows(spark, tmp_path):
    empty_docs = documents(spark, [])
    assert pack_sequences(empty_docs, Vocabulary.word_bpe()).collect() == []
    assert (
        write_training_order(empty_docs, Vocabulary.word_bpe(), str(tmp_path)).collect()
        == []
    )
    assert list(read_sequences(str(tmp_path))) == []
