"""Tokenize text into token ids using a Hugging Face `tokenizers` file."""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from tickertone.llm.exchange import pack
from tickertone.llm.words import lengths_to_bounds, iter_chunks, split_words

# Word cache capacity per Python worker. Each entry takes about 35 bytes.
CACHED_WORDS = 1_500_000

_WORDS_PER_CALL = 512

# Non-combining Latin, Greek and Cyrillic letters that normalize to a single lowercase letter.
_LETTER_RANGES = ["AZ", "az", "ÀÖ", "Øö", "øį", "ıž", "ΑΡ", "ΣΩ", "άώ", "Ѐџ"]
_LETTERS = "".join(
    chr(code)
    for first, last in _LETTER_RANGES
    for code in range(ord(first), ord(last) + 1)
)


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer configuration: the tokenizer file, read on the driver, and the end-of-document token id.

    Set `by_word` if the tokenizer discards whitespace and tokenizes each word independently. Each distinct word is
    then encoded only once, which produces the same ids several times faster.

    Set `uncased_bpe` if it is also a byte-level BPE that lowercases, splits letters from trailing punctuation, and
    marks the last token of each word. "Word", "word," and "WORD!" then share one cached encoding of "word".
    """

    path: str
    end_id: int
    by_word: bool = False
    uncased_bpe: bool = False

    @classmethod
    def word_bpe(cls, folder: str | None = None) -> Vocabulary:
        """Return the 49k word-level BPE vocabulary in `folder`, which defaults to $TOKENIZER_DIR."""
        path = f"{folder or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
        return cls(path, end_id=2, by_word=True, uncased_bpe=True)

    def id_bytes(self) -> int:
        """Return the number of bytes per token id: 2 if all ids fit in 16 bits, otherwise 4."""
        return (
            2
            if max(self.end_id, *Tokenizer.from_file(self.path).get_vocab().values())
            < 1 << 16
            else 4
        )


class _LetterModel:
    """Fast path for words made of lowercase `_LETTERS`, which need no normalization, regex splitting or offsets."""

    def __init__(self, tokenizer: Tokenizer, dtype: str) -> None:
        self._tokenizer = Tokenizer(tokenizer.model)
        self._dtype = dtype
        byte_level = ByteLevel(add_prefix_space=False, use_regex=False)
        self._tokenizer.pre_tokenizer = Sequence([WhitespaceSplit(), byte_level])
        vocab = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[list(vocab.values())] = [
            token.endswith(tokenizer.model.end_of_word_suffix) for token in vocab
        ]

    def ids_of_words(self, words: pa.Array) -> pa.Array:
        text = " ".join(words.to_numpy(zero_copy_only=False))
        ids = np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            self._dtype,
        )
        return pack(ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1))


class _Encoder:
    """Tokenizer wrapper that caches token ids per word."""

    def __init__(self, definition: str, vocabulary: Vocabulary, id_bytes: int) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = vocabulary.by_word
        self._dtype = f"<u{id_bytes}"
        self._end = np.array(vocabulary.end_id, self._dtype).tobytes()
        self._letters = (
            _LetterModel(self._tokenizer, self._dtype)
            if vocabulary.uncased_bpe
            else None
        )
        self._known = pa.table(
            {"word": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        ids = self._word_by_word(texts) if self._by_word else self._whole(texts)
        return pc.binary_join_element_wise(ids, self._end, b"")

    def _whole(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in _decode_texts(texts)
        )
        return pa.array(
            [np.array(encoding.ids, self._dtype).tobytes() for encoding in encodings],
            pa.binary(),
        )

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        vocabulary, codes, bounds = split_words(texts)
        words = vocabulary.cast(pa.string())
        ids = self._part_by_part(words) if self._letters else self._look_up(words)
        return pc.binary_join(
            pa.LargeListArray.from_arrays(bounds, ids.take(codes)), b""
        )

    def _part_by_part(self, words: pa.Array) -> pa.Array:
        parts = pa.concat_arrays(_split_letters_and_rest(words)).dictionary_encode()
        ids = self._look_up(parts.dictionary).take(parts.indices)
        return pc.binary_join_element_wise(ids[: len(words)], ids[len(words) :], b"")

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids for an array of distinct words, encoding only the cache misses."""
        positions = pc.index_in(self._known["word"], words)
        hit_positions = positions.drop_null().to_numpy()
        is_miss = np.ones(len(words), bool)
        is_miss[hit_positions] = False
        uncached_words = words.filter(is_miss)
        new_entries = pa.table(
            {"word": uncached_words, "ids": self._learn(uncached_words)}
        )
        ids = pa.concat_tables([self._known.filter(positions.is_valid()), new_entries])[
            "ids"
        ].combine_chunks()
        row_indices = np.empty(len(words), np.int32)
        row_indices[np.concatenate([hit_positions, np.flatnonzero(is_miss)])] = (
            np.arange(len(words))
        )
        # When the cache is full, evict the newest entries: frequent words tend to be cached first.
        retained = (
            self._known
            if len(self._known) < CACHED_WORDS
            else self._known.slice(0, CACHED_WORDS // 2)
        )
        self._known = pa.concat_tables([retained, new_entries])
        return ids.take(row_indices)

    def _learn(self, words: pa.Array) -> pa.Array:
        if not self._letters:
            return _encode_in_batches(self._ids_of_words, words)
        is_alpha = pc.match_substring_regex(words, f"^[{_LETTERS}]+$").to_numpy(
            zero_copy_only=False
        )
        alpha_ids = _encode_in_batches(
            self._letters.ids_of_words, words.filter(is_alpha)
        )
        other_ids = _encode_in_batches(self._ids_of_words, words.filter(~is_alpha))
        row_indices = (
            np.where(
                is_alpha, np.cumsum(is_alpha), len(alpha_ids) + np.cumsum(~is_alpha)
            )
            - 1
        )
        return pa.concat_arrays([alpha_ids, other_ids]).take(row_indices)

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        """Encode the words as a single string for speed, then split the ids at word boundaries."""
        decoded_words = _decode_texts(words)
        encoding = self._tokenizer.encode(
            " ".join(decoded_words), add_special_tokens=False
        )
        word_starts = lengths_to_bounds(np.fromiter(map(len, decoded_words), int) + 1)
        token_bounds = np.searchsorted(
            [start for start, _ in encoding.offsets], word_starts
        )
        return pack(np.array(encoding.ids, self._dtype), token_bounds)


def _split_letters_and_rest(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split words into lowercased `_LETTERS` and trailing ASCII punctuation. Non-matching words give ("", word)."""
    is_splittable = pc.match_substring_regex(words, f"^[{_LETTERS}]+[[:punct:]]*$")
    splittable = pc.if_else(is_splittable, words, "")
    letters = pc.utf8_lower(pc.ascii_rtrim(splittable, string.punctuation))
    return letters, pc.if_else(
        is_splittable, pc.utf8_ltrim(splittable, _LETTERS), words
    )


def _encode_in_batches(
    encode_fn: Callable[[pa.Array], pa.Array], words: pa.Array
) -> pa.Array:
    batches = (
        encode_fn(words.slice(offset, _WORDS_PER_CALL))
        for offset in range(0, len(words), _WORDS_PER_CALL)
    )
    return pa.chunked_array(batches, pa.binary()).combine_chunks()


def _decode_texts(texts: pa.Array) -> list[str]:
    raw = texts.fill_null("").cast(pa.binary()).to_numpy(zero_copy_only=False)
    return [text.decode(errors="replace") for text in raw]


def tokenize(docs: DataFrame, vocabulary: Vocabulary, id_bytes: int = 4) -> DataFrame:
    """Replace `text` with `ids`: its token ids followed by `end_id`, packed as little-endian unsigned integers.

    Null or empty text produces only `end_id`. Other columns pass through; an existing `ids` column is overwritten.
    """
    # Workers reuse broadcast values across tasks, so storing the encoder in one preserves its word cache.
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(vocabulary.path).read_text("utf-8")}
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Avoid oversubscribing the CPU: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = _Encoder(
                broadcast.value["definition"], vocabulary, id_bytes
            )
        for chunk in iter_chunks(batches):
            yield chunk.append_column(
                "ids", broadcast.value["encoder"].encode(chunk["text"])
            ).drop_columns("text")

    passthrough_schema = docs.drop("ids", "text").schema
    return docs.drop("ids").mapInArrow(
        encode, StructType([*passthrough_schema, StructField("ids", BinaryType())])
    )
