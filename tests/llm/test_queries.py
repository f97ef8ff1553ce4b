"""Test the LLM queries and the corpus pipeline against the sample tables."""

import os
from collections import Counter
from hashlib import sha256
from itertools import batched
from math import ceil, floor, sumprod
from pathlib import Path
from struct import pack
from zlib import crc32

import duckdb
import pytest

import corpus_pipeline
from termlake.llm import queries, queries_sql
from termlake.workspace import materialize
from tests.llm import brute_force
from tests.llm.corpora import (
    make_parquet_df,
    preserves_conflicting_columns,
    assert_same_rows,
    with_conflicting_columns,
)
from tests.llm.tokenizing import BYTE_BPE, WORD_BPE, plain_tokenizer

DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def texts(spark, sample_dir) -> dict[int, str]:
    return dict(queries.documents(spark, sample_dir).select("doc_id", "text").collect())


@pytest.mark.parametrize(
    "name",
    [
        "line_dedup",
        "exact_top_k",
        "jaccard_join",
        "substring_dedup",
        "phrase_collocations",
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    result = getattr(queries, name)(spark, sample_dir)
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(queries_sql, f"{name.upper()}_SQL"))
        assert result.columns == expected.columns and assert_same_rows(
            result.collect(), expected.fetchall()
        )


def test_source_mix(spark, sample_dir):
    rows = queries.source_mix(spark, sample_dir).collect()
    total_size = sum(row.size for row in rows)
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        total_size
    )
    assert sum(row.taken for row in rows) == pytest.approx(total_size, rel=0.08)
    assert all(row.taken <= 3 * row.size for row in rows)
    docs = queries.documents(spark, sample_dir).select("source", "text").collect()
    expected = brute_force.compute_source_targets(docs, (1, 2, 3), 3)
    for row in rows:
        source_size, target = expected[row.source]
        assert (row.source_size, row.target) == (
            source_size,
            pytest.approx(float(target)),
        )
        assert row.taken in (
            row.size * floor(target / source_size),
            row.size * ceil(target / source_size),
        )


def test_line_dedup(spark, sample_dir, texts):
    deduplicated = brute_force.remove_shared_lines(texts.items(), 40, 5, max)
    expected = [
        (doc_id, *counts, sha256(text.encode()).hexdigest())
        for doc_id, text, *counts in deduplicated
    ]
    assert assert_same_rows(queries.line_dedup(spark, sample_dir).collect(), expected)


def test_exact_top_k(spark, sample_dir):
    vectors = (
        queries.embeddings(spark, sample_dir).select("vec_id", "embedding").collect()
    )
    quantized_vectors = [
        (vec_id, [floor(256 * x) for x in vector]) for vec_id, vector in vectors
    ]
    query_vectors = [row for row in quantized_vectors if row[0] % 50 == 0]
    expected = brute_force.find_nearest_neighbors(
        query_vectors, quantized_vectors, 5, lambda a, b: -sumprod(a, b)
    )
    assert assert_same_rows(
        (
            (*row[:3], -row.score)
            for row in queries.exact_top_k(spark, sample_dir).collect()
        ),
        expected,
    )


def test_jaccard_join(spark, sample_dir, texts):
    expected = brute_force.find_near_duplicate_groups(list(texts.items()), 5, 0.8)
    assert assert_same_rows(queries.jaccard_join(spark, sample_dir).collect(), expected)


def test_substring_dedup(spark, sample_dir, texts):
    deduplicated = brute_force.remove_duplicate_passages(texts.items(), 20)
    expected = [
        (doc_id, *counts, sha256(" ".join(words).encode()).hexdigest())
        for doc_id, words, *counts in deduplicated
    ]
    assert assert_same_rows(
        queries.substring_dedup(spark, sample_dir).collect(), expected
    )


def test_language_id_on_held_out_documents(spark, sample_dir):
    rows = (
        queries.language_id(spark, sample_dir)
        .join(queries.documents(spark, sample_dir), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out]
    assert sum(row.lang_pred == row.lang for row in held_out_rows) >= 0.98 * len(
        held_out_rows
    )
    assert sum(row.rejected for row in held_out_rows) <= 0.02 * len(held_out_rows)


def test_token_count(spark, sample_dir, texts):
    counts = {
        doc_id: len(plain_tokenizer(WORD_BPE)(text)) for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), count, count > 2048)
        for doc_id, count in counts.items()
    ]
    assert assert_same_rows(queries.token_count(spark, sample_dir).collect(), expected)


def test_suffix_array_dedup(spark, sample_dir, texts):
    expected = [
        (
            doc_id,
            size := len(texts[doc_id].encode()),
            size - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, retained_bytes, spans in brute_force.remove_repeated_bytes(
            texts.items(), 200
        )
    ]
    assert assert_same_rows(
        queries.suffix_array_dedup(spark, sample_dir).collect(), expected
    )


def test_sequence_packing(spark, sample_dir, texts):
    token_ids = {
        doc_id: [*plain_tokenizer(BYTE_BPE)(text), 1] for doc_id, text in texts.items()
    }
    sequence_lengths = Counter()
    for chunk in queries.sequence_packing(spark, sample_dir).collect():
        chunk_tokens = token_ids[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        assert (chunk.ids_crc32, chunk.doc_tokens) == (
            crc32(pack(f"<{chunk.length}I", *chunk_tokens)),
            len(token_ids[chunk.doc_id]),
        )
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert sequence_lengths.total() == sum(map(len, token_ids.values())) and {
        sequence_lengths[n] for n in range(len(sequence_lengths) - 1)
    } == {2048}


def test_graph_neighbours(spark, sample_dir):
    vectors = [
        tuple(row)
        for row in queries.embeddings(spark, sample_dir)
        .select("vec_id", "embedding")
        .collect()
    ]
    query_vectors = [
        (vec_id, vector) for vec_id, vector in vectors if vec_id % 100 == 0
    ]
    expected = {
        (row[0], *row[2:])
        for row in brute_force.find_nearest_neighbors(
            query_vectors, vectors, 10, brute_force.distance
        )
    }
    actual = {
        (row[0], *row[2:])
        for row in queries.graph_neighbours(spark, sample_dir).collect()
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.9 * len(
        expected
    )


def test_phrase_collocations(spark, sample_dir):
    docs = (
        queries.documents(spark, sample_dir).select("doc_id", "text", "lang").collect()
    )
    expected = list(brute_force.find_collocations(docs, 100, 5, 100, 2000))
    assert expected and assert_same_rows(
        queries.phrase_collocations(spark, sample_dir).collect(), expected
    )


def test_best_fit_packing(spark, sample_dir, texts):
    token_ids = {
        doc_id: [*plain_tokenizer(WORD_BPE)(text), 0] for doc_id, text in texts.items()
    }
    expected = [
        (
            doc_id,
            chunk_index,
            2048 * chunk_index,
            len(chunk_tokens),
            crc32(pack(f"<{len(chunk_tokens)}I", *chunk_tokens)),
        )
        for doc_id in token_ids
        for chunk_index, chunk_tokens in enumerate(batched(token_ids[doc_id], 2048))
    ]
    chunks = queries.best_fit_packing(spark, sample_dir).collect()
    assert assert_same_rows((chunk[:5] for chunk in chunks), expected)
    assert len({chunk.sequence_id for chunk in chunks}) == ceil(
        sum(map(len, token_ids.values())) / 2048
    )


def test_each_pipeline_stage_processes_previous_stage_output(spark):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))
    rows = queries.documents(spark, data_dir).collect()
    rows += [
        rows[0],
        rows[0],
        (None,) * 5,
        (900, "", "en", "src0", 0),
        (None, rows[1].text * 40, None, None, None),
    ]
    docs_df = with_conflicting_columns(
        make_parquet_df(spark, rows, DDL),
        "score",
        "rejected",
        "n_lines",
        "size",
        "copies",
        "copy",
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        input_columns = docs_df.columns
        docs_df = materialize(stage(spark, docs_df, data_dir))
        results.append(docs_df.collect())
        if stage is not corpus_pipeline.pack_sequences:
            assert docs_df.columns == input_columns and preserves_conflicting_columns(
                results[-1]
            )

    identified, cleaned, deduplicated, mixed = (
        [tuple(row[:2]) for row in result] for result in results[:-1]
    )
    assert len(identified) >= 0.95 * len(rows) and all(text for _, text in identified)
    expected_cleaned = brute_force.remove_shared_lines(identified, 40, 5, max)
    assert assert_same_rows(
        cleaned, (row[:2] for row in expected_cleaned if brute_force.words(row[1]))
    )
    assert all(row.n_chars == len(row.text) for row in results[1])
    doc_components = zip(
        cleaned, brute_force.find_near_duplicate_groups(cleaned, 5, 0.8)
    )
    assert assert_same_rows(
        deduplicated,
        {
            doc
            for doc, (doc_id, _, component_id) in doc_components
            if doc_id == component_id
        },
    )
    assert set(mixed) < set(deduplicated) and set(Counter(mixed).values()) == {1, 2, 3}
    assert sum(chunk.length for chunk in results[-1]) == sum(
        len(plain_tokenizer(BYTE_BPE)(t)) + 1 for _, t in mixed
    )


def test_pipeline_drops_documents_emptied_by_line_dedup(spark):
    paragraph = "One paragraph that is long enough to count as a shared line.\n \n"
    other_docs = [(200, None), (201, " "), (-1, f"{paragraph}own")]
    docs_df = make_parquet_df(
        spark,
        [
            (*doc, "en", "web", 0)
            for doc in [*enumerate([paragraph] * 200), *other_docs]
        ],
        DDL,
    )
    deduplicated_df = corpus_pipeline.drop_shared_lines(spark, docs_df, "").select(
        "doc_id", "text"
    )
    assert assert_same_rows(
        deduplicated_df.collect(),
        [(199, paragraph), (200, None), (201, " "), (-1, " \nown")],
    )


def test_pipeline_rejects_unlabeled_corpus_with_warning(spark, caplog):
    docs_df = make_parquet_df(spark, [(1, "some words", None, "web", 10)], DDL)
    assert (
        corpus_pipeline.keep_identified_languages(spark, docs_df, "").isEmpty()
        and "all are rejected" in caplog.text
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    make_parquet_df(spark, [], DDL).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
