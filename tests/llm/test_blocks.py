import pytest

from termlake.llm import blocks


@pytest.mark.parametrize("extra_bytes", [0, 2000])
def test_block_size_is_bounded_for_null_text_and_wide_rows(
    spark, monkeypatch, extra_bytes
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 100_000)
    docs_df = spark.range(100_000).selectExpr(
        "id AS doc_id", "string(NULL) AS text", f"array(space({extra_bytes}))"
    )
    max_block_rows = max(
        count
        for _, count in blocks.BlockedCorpus(docs_df)
        .rows.groupBy("block")
        .count()
        .collect()
    )
    assert max_block_rows * (extra_bytes + blocks.ROW_BYTES) < 2 * blocks.BLOCK_BYTES
