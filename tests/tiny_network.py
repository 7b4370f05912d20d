"""Build a synthetic model directory for the neural classifier tests, since the test data has no neural model.

The model is a single-layer ONNX network that uses the `word_weights` table as its embedding, so it exercises the
real inference path (tokenizer, ONNX Runtime, batching) with predictable outputs.
"""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from tests.support import load_rows, collect_rows
from tickertone.sources.schemas import WORD_WEIGHTS

# ONNX tensor element types.
_FLOAT, _INT64 = 1, 7


def export_word_weights(input_dir: str, model_dir: Path) -> str:
    """Write the tokenizer, ONNX model and config to `model_dir` and return its path."""
    weights = {"[UNK]": 0.0} | dict(collect_rows(load_rows(input_dir, WORD_WEIGHTS)))
    tokenizer = Tokenizer(
        models.WordLevel({word: i for i, word in enumerate(weights)}, "[UNK]")
    )
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(r"\P{L}+"), "removed")
    tokenizer.save(str(model_dir / "tokenizer.json"))
    (model_dir / "model.onnx").write_bytes(
        _build_onnx_model(
            np.array([[0, weight] for weight in weights.values()], np.float32)
        )
    )
    (model_dir / "config.json").write_text(
        json.dumps({"id2label": {"0": "negative", "1": "positive"}})
    )
    return str(model_dir)


def _build_onnx_model(embedding: np.ndarray) -> bytes:
    """Serialize a model that sums token embeddings into logits. Encoded by hand because `onnx` is not installed."""

    def encode_tensor(name: str, elem_type: int, values: np.ndarray) -> bytes:
        return _encode_message(
            *((1, dim) for dim in values.shape),
            (2, elem_type),
            (8, name),
            (9, values.tobytes()),
        )

    def encode_value_info(name: str, elem_type: int) -> bytes:
        return _encode_message(
            (1, name), (2, _encode_message((1, _encode_message((1, elem_type)))))
        )

    keepdims_attr = _encode_message((1, "keepdims"), (3, 0), (20, 2))
    graph = _encode_message(
        (
            1,
            _encode_message(
                (1, "embedding"), (1, "input_ids"), (2, "rows"), (4, "Gather")
            ),
        ),
        (
            1,
            _encode_message(
                (1, "rows"),
                (1, "axis"),
                (2, "logits"),
                (4, "ReduceSum"),
                (5, keepdims_attr),
            ),
        ),
        (2, "word_weights"),
        (5, encode_tensor("embedding", _FLOAT, embedding)),
        (5, encode_tensor("axis", _INT64, np.array([1], np.int64))),
        (11, encode_value_info("input_ids", _INT64)),
        (12, encode_value_info("logits", _FLOAT)),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    parts = []
    for field_number, value in fields:
        if isinstance(value, int):
            parts += [_encode_varint(field_number << 3), _encode_varint(value)]
        else:
            payload = value.encode() if isinstance(value, str) else value
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(payload)),
                payload,
            ]
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )
