import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from termlake.llm import collocations, polls
from termlake.llm.double_array import DEAD, ROOT, DoubleArrayTrie
from tests.llm import brute_force
from tests.llm.corpora import (
    generate_edge_case_documents,
    make_parquet_df,
    assert_same_rows,
    with_conflicting_columns,
)

DDL = "doc_id bigint, text string, lang string"
PATHS = st.lists(
    st.lists(st.sampled_from([b"", b"a", b"b", b"ab", b"\xff", b"c"]), max_size=4).map(
        tuple
    ),
    unique=True,
)


def traverse_trie(trie: DoubleArrayTrie, path: tuple[bytes, ...]) -> int:
    state = np.array([ROOT])
    for word in path:
        state = trie.advance(state, trie.symbols(pa.array([word])))
    return state[0]


@settings(deadline=None)
@given(PATHS, PATHS)
def test_trie_maps_only_its_paths_and_prefixes_to_distinct_states(paths, other_paths):
    trie = DoubleArrayTrie.of(pa.array(paths, pa.list_(pa.binary())))
    assert [traverse_trie(trie, path) for path in paths] == trie.accepting.tolist()
    prefixes = {path[:length] for path in [*paths, ()] for length in range(5)}
    assert len({traverse_trie(trie, path) for path in prefixes} - {DEAD}) == len(
        prefixes
    )
    assert all(
        traverse_trie(trie, path) == DEAD for path in set(other_paths) - prefixes
    )


def test_large_trie_is_densely_packed():
    words = np.random.default_rng(0).zipf(1.3, (30_000, 3)) % 5000
    paths = list({tuple(b"%d" % word for word in row) for row in words})
    trie = DoubleArrayTrie.of(pa.array(paths))
    assert np.mean(trie.check >= 0) > 0.5
    assert [traverse_trie(trie, path) for path in paths[:200]] == trie.accepting[
        :200
    ].tolist()


def corpus() -> list[tuple]:
    rng = random.Random(3)
    fragments = [
        "New York",
        "new york city",
        "ha ha ha",
        "É",
        "é",
        "a",
        "b",
        "😀",
        "\x00",
        "x\xa0y",
    ]
    fragments += " \t.,;:!?\n\v\f\r"
    texts = [
        " ".join(rng.choices(fragments, [6] * 10 + [1] * 12, k=rng.randrange(60)))
        for _ in range(80)
    ]
    docs = [*generate_edge_case_documents(1), *enumerate(texts), (7, "la " * 70_000)]
    return [
        (*doc, lang)
        for doc in docs
        for lang in rng.choices(["en", "en", "und", None, "", "a b"], k=2)
    ]


@pytest.mark.parametrize(
    ("min_count", "max_words", "percent", "count"), [(4, 5, 100, 2000), (9, 2, 50, 3)]
)
def test_phrases_match_brute_force(spark, min_count, max_words, percent, count):
    docs, original_conf = corpus(), spark.conf.getAll
    docs_df = with_conflicting_columns(
        make_parquet_df(spark, docs, DDL), "path", "number", "a", "score", "rank"
    )
    result_df = collocations.get_top_phrases_per_language(
        collocations.score_phrases(docs_df, min_count, max_words, percent), count
    )
    expected = list(
        brute_force.find_collocations(docs, min_count, max_words, percent, count)
    )
    assert len(expected) > 10 and assert_same_rows(result_df.collect(), expected)
    assert spark.conf.getAll == original_conf


def test_phrases_match_brute_force_with_small_tries_and_relays(
    spark, small_shards, monkeypatch
):
    monkeypatch.setattr(polls, "MIN_QUESTIONS_PER_ROW", 1e9)
    monkeypatch.setattr(collocations, "PATHS_PER_TRIE", 400)
    monkeypatch.setattr(collocations, "MAX_TRIE_BYTES", 9000)
    trie_sizes = []
    original_share = collocations.share
    monkeypatch.setattr(
        collocations,
        "share",
        lambda spark, payload: trie_sizes.append(payload[0].nbytes)
        or original_share(spark, payload),
    )
    docs = [doc for doc in corpus() if len(doc[1] or "") < 400]
    result_df = collocations.get_top_phrases_per_language(
        collocations.score_phrases(make_parquet_df(spark, docs, DDL), 7, 6, 80), 2000
    )
    expected = brute_force.find_collocations(docs, 7, 6, 80, 2000)
    assert (
        assert_same_rows(result_df.collect(), expected)
        and len(trie_sizes) > 1
        and max(trie_sizes) <= 9000
    )


def test_scores_are_exact_beyond_64_bits(spark):
    freq = 10**12 + 7
    left = 3 * 10**12 + 1
    right = 7 * 10**13 + 3
    total = 10**15 + 9
    counts = [
        ([b"en"], total),
        ([b"en", b"x"], left),
        ([b"en", b"y"], right),
        ([b"en", b"x", b"y"], freq),
    ]
    scored_df = collocations.score_counts(
        make_parquet_df(spark, counts, "path array<binary>, count bigint"), 100, 100
    )
    assert scored_df.collect() == [
        ("en", "x y", freq, left, right, total, 1000 * freq * total // (left * right))
    ]


@pytest.mark.parametrize(
    "docs",
    [[], [(1, None, None), (2, "", "en"), (3, " .\n", "en"), (4, "once only", "en")]],
)
def test_no_frequent_phrases(spark, docs):
    assert (
        collocations.get_top_phrases_per_language(
            collocations.score_phrases(make_parquet_df(spark, docs, DDL)), 5
        ).collect()
        == []
    )
