import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termlake.llm.repeats import remove_repeats
from termlake.llm.suffix_array import compute_permuted_lcp, suffix_array
from tests.llm import brute_force
from tests.llm.corpora import (
    generate_edge_case_documents,
    make_parquet_df,
    preserves_conflicting_columns,
    assert_same_rows,
    with_conflicting_columns,
)


def to_removal_tuples(rows):
    return [(row.doc_id, bytes(row.kept), tuple(map(tuple, row.spans))) for row in rows]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\x00", b"a", b"b", b"\xff", b"abab", b"abaababaab"]),
        max_size=60,
    ).map(b"".join)
)
def test_suffix_array_and_lcp_match_naive_sort(text):
    text_bytes = np.frombuffer(text, np.uint8)
    suffix_starts = suffix_array(text_bytes)
    assert suffix_starts.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    previous_starts = [len(text), *suffix_starts]
    expected = [
        len(os.path.commonprefix([text[i:], text[j:]]))
        for i, j in zip(suffix_starts, previous_starts)
    ]
    assert (
        compute_permuted_lcp(text_bytes, suffix_starts)[suffix_starts].tolist()
        == expected
    )


def test_suffix_array_handles_ranks_exceeding_16_bits():
    text = random.Random(0).randbytes(150_000)
    text += text[:50]
    expected = sorted(range(len(text)), key=lambda start: text[start : start + 64])
    assert suffix_array(np.frombuffer(text, np.uint8)).tolist() == expected


@pytest.mark.parametrize("size", [8, 37, 200])
def test_matches_brute_force(spark, small_shards, size):
    docs = generate_edge_case_documents(size)
    result = remove_repeats(
        with_conflicting_columns(make_parquet_df(spark, docs), "kept"), size
    ).collect()
    assert assert_same_rows(
        to_removal_tuples(result), brute_force.remove_repeated_bytes(docs, size)
    )
    assert assert_same_rows([(row.doc_id, row.text) for row in result], docs)
    assert preserves_conflicting_columns(result)


def test_finds_boundary_matches_of_passage_split_across_shards(
    spark, small_shards, settings
):
    rng = random.Random(0)

    def generate_random_text(length, alphabet):
        return "".join(rng.choices(alphabet, k=length))

    passage = generate_random_text(192, "abcdefghijklmnopqrstuvwxyz")
    docs = [
        (n, generate_random_text(30, "xyz") + passage + generate_random_text(30, "xyz"))
        for n in range(300)
    ]
    expected = list(brute_force.remove_repeated_bytes(docs, 200))
    assert 20 < sum(bool(spans) for *_, spans in expected) < 280
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert assert_same_rows(
            to_removal_tuples(remove_repeats(make_parquet_df(spark, docs)).collect()),
            expected,
        )


def test_matches_meet_minimum_length_and_stay_within_documents(spark):
    text = random.Random(1).randbytes(500).hex()
    docs = [
        (1, text),
        (2, f"-{text[:199]}-"),
        (3, f"+{text[300:500]}+"),
        (4, text[600:750]),
        (5, text[750:900]),
    ]
    spans = {
        doc_id: spans
        for doc_id, _, spans in to_removal_tuples(
            remove_repeats(make_parquet_df(spark, docs)).collect()
        )
    }
    assert spans == {1: ((300, 500),), 2: (), 3: ((1, 201),), 4: (), 5: ()}


@pytest.mark.parametrize("docs", [[], [(None, None)]])
def test_handles_empty_input_and_null_documents(spark, docs):
    assert to_removal_tuples(
        remove_repeats(make_parquet_df(spark, docs)).collect()
    ) == [(None, b"", ())] * len(docs)
