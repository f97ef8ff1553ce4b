from math import ceil, inf

import numpy as np
import pyarrow as pa
import pytest

from termlake.llm import blocks, polls
from termlake.llm.arrays import from_binary
from termlake.llm.jaccard import JaccardJoin
from termlake.llm.repeats import remove_repeats
from termlake.llm.substrings import dedup_substrings
from termlake.llm.words import TYPICAL_WORD_BYTES
from tests.comparing import get_executed_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    generate_edge_case_documents,
    make_parquet_df,
    assert_same_rows,
)


@pytest.fixture
def relays(small_shards, monkeypatch):
    """Force relay routing, which is normally used for very large corpora."""
    monkeypatch.setattr(polls, "MIN_QUESTIONS_PER_ROW", inf)


@pytest.mark.parametrize(
    ("corpus_bytes", "kind"), [(1e10, polls.DirectRouter), (1e14, polls.RelayRouter)]
)
def test_router_batches_over_100_requests_per_row(corpus_bytes, kind):
    num_requests = blocks.BLOCK_BYTES // TYPICAL_WORD_BYTES
    router = polls.route(
        polls.FREQUENCY,
        ceil(corpus_bytes / TYPICAL_WORD_BYTES / blocks.QUESTIONS_PER_SHARD),
        num_requests,
    )
    fingerprints = np.random.default_rng(0).integers(
        2**64, size=num_requests, dtype=np.uint64
    )
    assert isinstance(router, kind)
    assert (
        len(router.send(0, *polls.build_frequency_requests(fingerprints)))
        < num_requests / 100
    )


def test_hot_key_requests_are_distributed_across_region_relays():
    router = polls.RelayRouter(polls.FREQUENCY, 10)
    requests = polls.build_frequency_requests(np.array([2**63], np.uint64))
    relay_ids = [
        router.send(block, *requests)["shard"][0].as_py() for block in range(30)
    ]
    assert sorted(relay_ids) == sorted([*range(50, 60)] * 3)


def test_relay_merges_duplicate_requests_without_overflow():
    router = polls.RelayRouter(polls.FREQUENCY, 10)
    requests = polls.build_frequency_requests(np.full(60_000, 2**63, np.uint64))
    forwarded = router.pass_on(
        pa.concat_tables(router.send(block, *requests) for block in (3, 13, 23))
    )
    assert forwarded.select(["block", "shard"]).to_pylist() == [
        {"block": 53, "shard": 50}
    ]
    assert from_binary(forwarded["count"], np.int64)[0].tolist() == [180_000]


def test_relayed_substring_dedup_matches_brute_force_and_reuses_shuffles(spark, relays):
    docs = generate_edge_case_documents(11)
    result = dedup_substrings(make_parquet_df(spark, docs))
    actual = [
        (row.doc_id, tuple(brute_force.words(row.text)), row.n_words, row.n_removed)
        for row in result.collect()
    ]
    assert assert_same_rows(actual, brute_force.remove_duplicate_passages(docs, 20))
    plan = get_executed_plan(result).partition("== Initial Plan ==")[0]
    # Two distributed lookups of four steps each, plus the removal step. The first lookup's responses are
    # relayed back twice because two steps consume them.
    assert (plan.count("FileScan"), plan.count("GroupsInArrow")) == (1, 10)


def test_relayed_repeat_removal_matches_brute_force(spark, relays, many_partitions):
    docs = generate_edge_case_documents(12)
    result = remove_repeats(make_parquet_df(spark, docs), 37).collect()
    actual = [
        (row.doc_id, bytes(row.kept), tuple(map(tuple, row.spans))) for row in result
    ]
    assert assert_same_rows(actual, brute_force.remove_repeated_bytes(docs, 37))


def test_relayed_jaccard_join_with_scaled_blocks_matches_brute_force(
    spark, relays, settings
):
    docs = generate_edge_case_documents(13)
    with settings({blocks.SCALE_SETTING: "0.5"}):
        result = JaccardJoin(make_parquet_df(spark, docs)).components().collect()
    assert assert_same_rows(
        result, brute_force.find_near_duplicate_groups(docs, 5, 0.8)
    )


@pytest.mark.parametrize("docs", [[], [(None, None), (1, "")]])
def test_relay_routing_handles_empty_input_and_blank_documents(spark, relays, docs):
    result = dedup_substrings(make_parquet_df(spark, docs)).drop("spans").collect()
    assert assert_same_rows(result, [(*doc, 0, 0) for doc in docs])
