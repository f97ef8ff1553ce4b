import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from termlake.llm.mixing import allocate_copies, explode_copies
from tests.llm import brute_force
from tests.llm.corpora import (
    generate_edge_case_documents,
    make_parquet_df,
    preserves_conflicting_columns,
    assert_same_rows,
    with_conflicting_columns,
)

DDL = "doc_id bigint, text string, source string"


def corpus(spark, doc_counts_by_source):
    sources = [
        source for source, count in doc_counts_by_source.items() for _ in range(count)
    ]
    return make_parquet_df(
        spark, [(n, "two words", source) for n, source in enumerate(sources)], DDL
    )


def test_targets_follow_weights_and_excess_is_redistributed(spark):
    # Sources sort by code point as B, a, é and null, so their weights are 1, 2, 3 and 1. The initial allocation
    # for a is below its cap, and exceeds it only after the excess from é is redistributed.
    rows = allocate_copies(
        corpus(spark, {"a": 700, "B": 4200, None: 2000, "é": 100}), (1, 2, 3)
    ).collect()
    targets = {row.source: row.target for row in rows}
    assert targets == pytest.approx({"B": 4600, "a": 4200, "é": 600, None: 4600})
    assert {row.source: row.source_size for row in rows} == {
        "a": 1400,
        "B": 8400,
        None: 4000,
        "é": 200,
    }
    for source, expected_copies in {
        "a": {3},
        "é": {3},
        "B": {0, 1},
        None: {1, 2},
    }.items():
        source_rows = [row for row in rows if row.source == source]
        assert {row.copies for row in source_rows} == expected_copies
        assert sum(row.size * row.copies for row in source_rows) == pytest.approx(
            targets[source], rel=0.04
        )


def test_handles_named_weights_custom_sizes_and_unreachable_budget(spark):
    docs_df = corpus(spark, {"web": 5, "books": 2, None: 1, "spam": 2}).withColumn(
        "size", F.lit(10)
    )
    weights = {"web": 1, "books": 5, None: 1, "absent": 9}
    allocated_df = allocate_copies(
        docs_df, weights, F.col("size"), total_share=50, max_rate=2
    ).select("source", "target", "copies")
    assert set(allocated_df.collect()) == {
        ("web", 100, 2),
        ("books", 40, 2),
        (None, 20, 2),
        ("spam", 0, 0),
    }


def test_sampling_of_edge_case_rows_is_independent_of_partitioning(spark):
    docs = [
        (*doc, [None, "", "a", "b"][len(doc[1] or "") % 4])
        for doc in generate_edge_case_documents(0)
    ] + [(7, " ", "blank")]
    docs_df = with_conflicting_columns(
        make_parquet_df(spark, docs, DDL), "target", "copy"
    )
    allocated_df = allocate_copies(docs_df, (1, 2, 3))
    result = allocated_df.collect()
    assert assert_same_rows(
        [row[:3] for row in result], docs
    ) and preserves_conflicting_columns(result)
    assert all(
        row.size == len(brute_force.words(row.text)) and row.copies <= 3
        for row in result
    )
    assert sorted(
        map(str, allocate_copies(docs_df.repartition(5), (1, 2, 3)).collect())
    ) == sorted(map(str, result))
    expected_copies = [
        (row.doc_id, row.text, copy_index)
        for row in result
        for copy_index in range(row.copies)
    ]
    assert Counter(
        map(
            tuple,
            explode_copies(allocated_df).select("doc_id", "text", "copy").collect(),
        )
    ) == Counter(expected_copies)


def test_plan_has_no_python_udfs_or_hash_shuffles(spark):
    plan = (
        explode_copies(allocate_copies(corpus(spark, {"a": 3}), [1]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not re.search("Python|Arrow|Pandas|hashpartitioning", plan)


def test_handles_empty_input(spark):
    assert explode_copies(allocate_copies(corpus(spark, {}), (1, 2, 3))).collect() == []


@pytest.mark.parametrize("weights", [[], {"a": -1}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        allocate_copies(spark.createDataFrame([], DDL), weights)
