from hashlib import sha256

import pytest

from termlake.llm.encoding import named_encoder
from termlake.llm.token_counts import TokenCountCache, count_tokens
from tests.llm.corpora import (
    generate_edge_case_documents,
    make_parquet_df,
    preserves_conflicting_columns,
    assert_same_rows,
    with_conflicting_columns,
)
from tests.llm.tokenizing import BYTE_BPE, PIECE_BPE, WORD_BPE, plain_tokenizer


@pytest.fixture
def cache(spark, tmp_path) -> TokenCountCache:
    return TokenCountCache(spark, str(tmp_path / "cache"))


def entries(spark, cache) -> int:
    return (
        spark.read.option("recursiveFileLookup", True)
        .parquet(cache.folder.path)
        .count()
    )


def test_counts_match_each_tokenizer_with_shared_cache(spark, cache):
    docs = generate_edge_case_documents(0)
    docs_df = with_conflicting_columns(make_parquet_df(spark, docs), "n_tokens")
    for tokenizer_file in (WORD_BPE, BYTE_BPE, PIECE_BPE):
        result = count_tokens(docs_df, named_encoder(tokenizer_file), cache).collect()
        expected = [
            (n, len((text or "").encode()), len(plain_tokenizer(tokenizer_file)(text)))
            for n, text in docs
        ]
        assert assert_same_rows(
            [(row.doc_id, row.n_bytes, row.n_tokens) for row in result], expected
        )
        assert preserves_conflicting_columns(result)


def test_appends_only_distinct_cache_misses(spark, cache):
    encoder = named_encoder(WORD_BPE)
    docs = [(1, "a b"), (2, "a \n b"), (2, "a \n b"), (3, None), (4, "")]
    count_tokens(make_parquet_df(spark, docs), encoder, cache)
    assert entries(spark, cache) == 2
    result = count_tokens(
        make_parquet_df(spark, [*docs, (5, "a\tb"), (6, "a b c")]), encoder, cache
    )
    assert entries(spark, cache) == 3
    assert sorted(row.n_tokens for row in result.collect()) == [0, 0, 2, 2, 2, 2, 3]


def test_uses_cached_count_despite_duplicate_entries(spark, cache):
    # Use a fake token count so the result can only have come from the cache.
    cache_entry_df = spark.createDataFrame(
        [(sha256(b"word").digest(), 99)], "content_digest binary, n_tokens bigint"
    )
    encoder = named_encoder(BYTE_BPE)
    cache.append(encoder.version, cache_entry_df)
    cache.append(encoder.version, cache_entry_df)
    assert count_tokens(
        make_parquet_df(spark, [(1, "word")]), encoder, cache
    ).collect() == [(1, 4, 99)]


def test_handles_empty_input(spark, cache):
    assert (
        count_tokens(
            make_parquet_df(spark, []), named_encoder(WORD_BPE), cache
        ).collect()
        == []
    )
