import pytest

from termlake.llm import blocks, lines, repeats, top_products, vectors


@pytest.fixture
def small_shards(monkeypatch):
    """Lower the block and shard size limits so that small inputs are split like large tables."""
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 6000)
    monkeypatch.setattr(blocks, "QUESTIONS_PER_SHARD", 700)
    monkeypatch.setattr(lines, "LINES_PER_SHARD", 500)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 1500)
    monkeypatch.setattr(top_products, "VECTORS_PER_SHARD", 150)
    monkeypatch.setattr(vectors, "QUERIES_PER_BLOCK", 20)
