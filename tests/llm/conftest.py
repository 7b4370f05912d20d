from __future__ import annotations

import pytest

from tickertone.llm import exchange, words


@pytest.fixture
def many_blocks(monkeypatch):
    """Lower the size limits so that even a small corpus spans multiple blocks and shards."""
    monkeypatch.setattr(words, "CHUNK_BYTES", 5000)
    monkeypatch.setattr(exchange, "SHARD_KEYS", 10_000)
