import numpy as np
import pytest

from termlake.llm import packing
from termlake.llm.encoding import named_encoder
from tests.llm.corpora import (
    generate_edge_case_documents,
    make_parquet_df,
    assert_same_rows,
    with_conflicting_columns,
)
from tests.llm.tokenizing import BYTE_BPE, plain_tokenizer

END, PAD = 1, 70_000


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.mark.parametrize(("length", "broadcast_partitions"), [(2048, 100), (7, 0)])
def test_chunks_fill_sequences_and_reconstruct_all_documents(
    spark, settings, monkeypatch, length, broadcast_partitions
):
    monkeypatch.setattr(packing, "MAX_BROADCAST_PARTITIONS", broadcast_partitions)
    docs = generate_edge_case_documents(0)
    docs_df = with_conflicting_columns(
        make_parquet_df(spark, docs), "ids", "offset"
    ).repartition(5)
    with settings(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "9",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    ):
        chunks = (
            packing.pack(docs_df, named_encoder(BYTE_BPE), END, length)
            .orderBy("sequence_id", "offset")
            .collect()
        )

    position, rebuilt_docs = 0, []
    for chunk in chunks:
        assert (chunk.sequence_id, chunk.offset) == divmod(position, length)
        assert (
            0
            < chunk.length
            == len(unpack_token_ids(chunk.ids))
            <= length - chunk.offset
        )
        if chunk.start == 0:
            rebuilt_docs.append((chunk.doc_id, chunk.doc_tokens, []))
        assert (chunk.doc_id, chunk.start) == (
            rebuilt_docs[-1][0],
            len(rebuilt_docs[-1][2]),
        )
        rebuilt_docs[-1][2].extend(unpack_token_ids(chunk.ids))
        position += chunk.length
    expected = [
        (doc_id, [*plain_tokenizer(BYTE_BPE)(text), END]) for doc_id, text in docs
    ]
    assert assert_same_rows(
        [(n, num_tokens, *ids) for n, num_tokens, ids in rebuilt_docs],
        [(n, len(ids), *ids) for n, ids in expected],
    )


@pytest.mark.parametrize(("words", "padding"), [(10, 5), (11, 0), (15, 0)])
def test_pads_last_sequence_unless_length_is_power_of_two(spark, words, padding):
    chunks_df = packing.pack(
        make_parquet_df(spark, [(4, " a" * words)]), named_encoder(BYTE_BPE), END, 8
    )
    first, last = (
        packing.assemble_sequences(chunks_df, PAD, 8).orderBy("sequence_id").collect()
    )
    assert unpack_token_ids(first.ids + last.ids) == [
        *plain_tokenizer(BYTE_BPE)(" a" * words),
        END,
        *[PAD] * padding,
    ]
    assert (first.boundaries, last.boundaries, last.n_tokens) == (
        [(0, 4, 0, 8)],
        [(0, 4, 8, words - 7)],
        words - 7,
    )


def test_handles_empty_input(spark):
    assert (
        packing.assemble_sequences(
            packing.pack(make_parquet_df(spark, []), named_encoder(BYTE_BPE), END), PAD
        ).collect()
        == []
    )
