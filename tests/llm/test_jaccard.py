import random
from collections import defaultdict
from itertools import combinations, product

import pytest

from termlake.llm.jaccard import JaccardJoin
from tests.llm import brute_force
from tests.llm.corpora import (
    generate_edge_case_documents,
    edited,
    make_parquet_df,
    preserves_conflicting_columns,
    generate_text,
    assert_same_rows,
    with_conflicting_columns,
)


@pytest.mark.parametrize(("words", "threshold", "orders"), [(5, 0.8, 3), (2, 0.5, 1)])
def test_components_match_brute_force(spark, small_shards, words, threshold, orders):
    docs = generate_edge_case_documents(words)
    result = JaccardJoin(
        with_conflicting_columns(make_parquet_df(spark, docs)), words, threshold, orders
    ).components()
    assert assert_same_rows(
        result.collect(), brute_force.find_near_duplicate_groups(docs, words, threshold)
    )


def test_finds_edges_between_non_leader_documents(spark):
    rng = random.Random(0)
    docs = [
        (
            n,
            " ".join(
                f"w{word}" for word in rng.sample(range(24), rng.randrange(7, 12))
            ),
        )
        for n in range(300)
    ]
    expected = list(brute_force.find_near_duplicate_groups(docs, 1, 0.65))
    assert 50 < len({component_id for *_, component_id in expected}) < 280
    assert assert_same_rows(
        JaccardJoin(make_parquet_df(spark, docs), 1, 0.65).components().collect(),
        expected,
    )


def test_edges_and_set_memberships_yield_all_similar_pairs(spark):
    docs = [(n, text) for n, (_, text) in enumerate(generate_edge_case_documents(3))]
    edges_df, membership_df = JaccardJoin(make_parquet_df(spark, docs)).links()
    members = defaultdict(list)
    for doc_id, set_id in membership_df.collect():
        members[set_id].append(doc_id)
    pairs = [pair for ids in members.values() for pair in combinations(ids, 2)]
    pairs += [
        pair
        for edge in edges_df.collect()
        for pair in product(members[edge.src], members[edge.dst])
    ]
    assert assert_same_rows(
        map(sorted, pairs), brute_force.find_similar_pairs(docs, 5, 0.8)
    )


def test_threshold_is_exact_and_components_are_transitive(spark):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{n}" for n in range(num_shingles + 4))

    docs = [
        (1, make_text("a", 64)),
        (2, make_text("a", 80)),
        (3, make_text("A", 100)),
        (4, make_text("b", 79)),
        (5, make_text("b", 100)),
    ]
    expected = [(1, 64, 1), (2, 80, 1), (3, 100, 1), (4, 79, 4), (5, 100, 5)]
    assert assert_same_rows(
        JaccardJoin(make_parquet_df(spark, docs)).components().collect(), expected
    )


def test_large_components_and_common_passages_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    rng, candidate_counts = random.Random(1), []
    original = generate_text(rng, 400, 5000)
    passage = generate_text(rng, 60, 5000)
    docs = [(n, edited(rng, original, 2)) for n in range(400)]
    docs += [(n, generate_text(rng, 40, 5000) + passage) for n in range(400, 800)]
    original_verify = JaccardJoin._verified

    def count_and_verify(join, candidates):
        candidate_counts.append(
            candidates.selectExpr("a.node AS a", "b.node AS b").distinct().count()
        )
        return original_verify(join, candidates)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    components = {
        row.doc_id: row.component_id
        for row in JaccardJoin(make_parquet_df(spark, docs)).components().collect()
    }
    assert components == {n: 0 if n < 400 else n for n in range(800)}
    assert sum(candidate_counts) < 20 * 400


def test_deduplication_keeps_one_row_per_component(spark):
    text, other_text = (generate_text(random.Random(seed), 200) for seed in (1, 2))
    expected = [
        (1, text),
        (3, other_text),
        (5, None),
        (5, None),
        (6, ""),
        (None, "no id"),
    ]
    docs = [
        *expected,
        (1, text),
        (2, f"{text} more"),
        (None, text),
        (4, other_text),
        (4, other_text),
    ]
    docs_df = with_conflicting_columns(make_parquet_df(spark, docs))
    result = JaccardJoin(docs_df).survivors()
    assert result.columns == docs_df.columns
    assert assert_same_rows(result.select("doc_id", "text").collect(), expected)
    assert preserves_conflicting_columns(result.collect())


@pytest.mark.parametrize("docs", [[], [(None, None), (1, " ")]])
def test_handles_empty_input_and_blank_documents(spark, docs):
    assert assert_same_rows(
        JaccardJoin(make_parquet_df(spark, docs)).components().collect(),
        [(n, 0, n) for n, _ in docs],
    )
