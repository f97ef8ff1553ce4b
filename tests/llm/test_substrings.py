import pytest

from termlake.llm.substrings import dedup_substrings, difference_cover
from tests.llm import brute_force
from tests.llm.corpora import (
    generate_edge_case_documents,
    make_parquet_df,
    preserves_conflicting_columns,
    assert_same_rows,
    with_conflicting_columns,
)


@pytest.mark.parametrize(
    ("period", "size"), [(1, 1), (2, 2), (7, 3), (13, 4), (16, 5), (21, 5)]
)
def test_difference_cover_is_small_and_covers_all_position_pairs(period, size):
    cover = difference_cover(period)
    assert len(cover) == size
    for i in range(period):
        for j in range(period):
            assert any(
                {(i + shift) % period, (j + shift) % period} <= set(cover)
                for shift in range(period)
            )


@pytest.mark.parametrize(("window", "period"), [(20, 13), (7, 7), (3, 1)])
def test_matches_brute_force(spark, small_shards, window, period):
    docs = generate_edge_case_documents(window)
    result = dedup_substrings(
        with_conflicting_columns(make_parquet_df(spark, docs), "spans"), window, period
    ).collect()
    actual = [
        (row.doc_id, tuple(brute_force.words(row.text)), row.n_words, row.n_removed)
        for row in result
    ]
    assert assert_same_rows(actual, brute_force.remove_duplicate_passages(docs, window))
    assert preserves_conflicting_columns(result)


def test_finds_window_length_passage_at_every_offset(spark):
    def make_document(doc_id, passage_length):
        unique_words = [f"own{doc_id}-{n}" for n in range(doc_id % 29)]
        return doc_id, " ".join(
            [
                *unique_words,
                *(f"shared{n}" for n in range(passage_length)),
                *unique_words[: doc_id % 3],
            ]
        )

    docs = [make_document(doc_id, 20 if doc_id < 100 else 19) for doc_id in range(130)]
    removed_counts = {
        row.doc_id: row.n_removed
        for row in dedup_substrings(make_parquet_df(spark, docs)).collect()
    }
    assert removed_counts == {
        doc_id: 20 if 0 < doc_id < 100 else 0 for doc_id in range(130)
    }


def test_distinguishes_long_windows_with_polynomial_hash_collisions(spark):
    thue_morse = [
        " ".join(letters[n.bit_count() % 2] for n in range(1024))
        for letters in ("ab", "ba", "ab")
    ]
    result = dedup_substrings(
        make_parquet_df(spark, list(enumerate(thue_morse))), window=1024
    )
    assert dict(result.select("doc_id", "n_removed").collect()) == {0: 0, 1: 0, 2: 1024}


def test_spans_are_byte_ranges_and_surrounding_whitespace_is_preserved(spark):
    docs = [(1, "a b c"), (2, "é\n\na  b\tc \nend")]
    result = {
        row.doc_id: row
        for row in dedup_substrings(
            make_parquet_df(spark, docs), window=3, period=2
        ).collect()
    }
    assert (result[1].text, result[1].spans) == ("a b c", [])
    assert (result[2].text, result[2].spans) == ("é\n\n \nend", [(4, 10)])


def test_texts_are_shuffled_once(spark):
    result = dedup_substrings(make_parquet_df(spark, generate_edge_case_documents(0)))
    result.collect()
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan") == 1


@pytest.mark.parametrize("docs", [[], [(None, None), (1, "")]])
def test_handles_empty_input_and_blank_documents(spark, docs):
    result = dedup_substrings(make_parquet_df(spark, docs)).drop("spans").collect()
    assert assert_same_rows(result, [(*doc, 0, 0) for doc in docs])
