from collections import Counter
from itertools import batched, groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from termlake.llm import bin_packing, configurations, packing
from termlake.llm.encoding import named_encoder
from tests.llm.corpora import (
    generate_edge_case_documents,
    make_parquet_df,
    assert_same_rows,
    with_conflicting_columns,
)
from tests.llm.tokenizing import WORD_BPE, plain_tokenizer

END = 0


def count_naive_best_fit_bins(histogram: dict[int, int], capacity: int) -> int:
    remaining_capacities = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if candidates := [
            remaining for remaining in remaining_capacities if remaining >= length
        ]:
            remaining_capacities.remove(min(candidates))
        remaining_capacities.append(min(candidates, default=capacity) - length)
    return len(remaining_capacities)


def sum_amounts(amounts: dict) -> Counter:
    totals = Counter()
    for configuration, amount in amounts.items():
        for length in configuration:
            totals[length] += amount
    return totals


@hypothesis_settings(deadline=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(0, 30)))
def test_plan_matches_histogram_and_is_no_worse_than_best_fit(histogram):
    plan = configurations.plan_sequences(histogram, 40)
    assert sum_amounts(plan.sequences) == Counter(histogram) and all(
        0 < sum(lengths) <= 40 for lengths in plan.sequences
    )
    assert len(plan) <= count_naive_best_fit_bins(histogram, 40)


def test_linear_program_finds_better_packing_than_best_fit():
    histogram = {510: 600, 270: 600, 260: 600, 230: 1200}
    plan = configurations.plan_sequences(histogram, 1000)
    assert (
        count_naive_best_fit_bins(histogram, 1000),
        len(plan),
        plan.from_program,
    ) == (1100, 900, 900)


def test_linear_program_approaches_lower_bound_for_billions_of_chunks():
    histogram = {length: 10**9 + 7919 * length for length in range(100, 276)}
    lower_bound = sum(length * count for length, count in histogram.items()) / 512
    amounts = configurations.solve_relaxation(histogram, 512, 0.25)
    assert (
        sum_amounts(amounts) == pytest.approx(histogram)
        and sum(amounts.values()) < 1.01 * lower_bound
    )
    plan = configurations.plan_sequences(histogram, 512)
    assert (
        sum_amounts(plan.sequences) == histogram
        and 0.95 * len(plan) < plan.from_program
    )
    assert (
        len(plan) < 1.003 * lower_bound
        and configurations.best_fit(histogram, 512, {}).total() > 1.03 * lower_bound
    )


@pytest.mark.parametrize(
    ("length", "broadcast_turns"), [(2048, 10_000), (64, 0), (1, 10_000)]
)
def test_packs_all_documents_and_splits_only_at_max_length(
    spark, settings, monkeypatch, length, broadcast_turns
):
    monkeypatch.setattr(bin_packing, "MAX_BROADCAST_TURNS", broadcast_turns)
    docs = [
        *generate_edge_case_documents(0),
        (1, "a " * (length - 1)),
        (2, "a " * length),
        (3, "a " * (2 * length - 1)),
    ]
    docs_df = with_conflicting_columns(
        make_parquet_df(spark, docs), "ids", "piece", "place"
    ).repartition(5)
    with settings(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "9",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    ):
        packed_df = bin_packing.pack_best_fit(
            docs_df, named_encoder(WORD_BPE), END, length
        )
        chunks = packed_df.orderBy("sequence_id", "offset").collect()

    expected = [
        (doc_id, chunk_index, chunk_index * length, len(ids), ids)
        for doc_id, text in docs
        for chunk_index, ids in enumerate(
            batched([*plain_tokenizer(WORD_BPE)(text), END], length)
        )
    ]
    assert assert_same_rows(
        [
            (*chunk[:4], tuple(np.frombuffer(chunk.ids, "<u4").tolist()))
            for chunk in chunks
        ],
        expected,
    )
    for index, (sequence_id, sequence_chunks) in enumerate(
        groupby(chunks, lambda chunk: chunk.sequence_id)
    ):
        offsets, lengths = zip(
            *((chunk.offset, chunk.length) for chunk in sequence_chunks)
        )
        assert (
            sequence_id == index
            and sum(lengths) <= length
            and list(offsets) == [0, *np.cumsum(lengths[:-1])]
        )
    assert index < len(
        configurations.plan_sequences(Counter(chunk.length for chunk in chunks), length)
    )


def test_assembles_chunks_into_padded_sequences(spark):
    docs_df = make_parquet_df(
        spark, [(1, "a " * 4), (2, "b " * 5), (3, "c " * 2), (4, None)]
    )
    sequences = packing.assemble_sequences(
        bin_packing.pack_best_fit(docs_df, named_encoder(WORD_BPE), END, 8), 9, 8
    ).collect()
    sizes_by_doc_ids = {
        tuple(chunk.doc_id for chunk in row.boundaries): (row.n_tokens, len(row.ids))
        for row in sequences
    }
    assert sizes_by_doc_ids == {(1, 3): (8, 32), (2, 4): (7, 32)}


def test_empty_input_returns_no_rows(spark):
    assert (
        bin_packing.pack_best_fit(
            make_parquet_df(spark, []), named_encoder(WORD_BPE), END
        ).collect()
        == []
    )
