import random

import numpy as np
import pytest

from termlake.llm import lines
from termlake.llm.bloom import BloomFilter
from termlake.metrics import get_metric_values
from tests.llm import brute_force
from tests.llm.corpora import (
    generate_edge_case_documents,
    make_parquet_df,
    preserves_conflicting_columns,
    assert_same_rows,
    with_conflicting_columns,
)

FOOTER = "This footer line is exactly forty long!!"


@pytest.mark.parametrize(
    ("keep", "min_length", "min_documents", "broadcast_bytes"),
    [("first", 1, 2, 1 << 20), ("last", 12, 5, 0)],
)
def test_matches_brute_force_with_and_without_bloom_filter_broadcast(
    spark, small_shards, monkeypatch, keep, min_length, min_documents, broadcast_bytes
):
    monkeypatch.setattr(lines, "MAX_BROADCAST_BYTES", broadcast_bytes)
    docs = generate_edge_case_documents(1)
    docs_df = with_conflicting_columns(make_parquet_df(spark, docs), "N_Lines")
    result = lines.dedup_lines(docs_df, min_length, min_documents, keep).collect()
    keep_fn = {"first": min, "last": max}[keep]
    expected = list(
        brute_force.remove_shared_lines(docs, min_length, min_documents, keep_fn)
    )
    assert sum(num_dropped for *_, num_dropped in expected) > 100
    assert assert_same_rows(
        [(row.doc_id, row.text, row.n_lines, row.n_dropped) for row in result], expected
    )
    assert preserves_conflicting_columns(result)


def test_thresholds_count_code_points_and_documents(spark):
    short_line = "é" * 39
    rare_line = "This other line is in four documents only, if often."
    docs = [
        (
            n,
            "\n".join(
                [
                    f" {FOOTER.upper()}\r" if n % 2 else FOOTER,
                    short_line,
                    *[rare_line] * (2 * n),
                ]
            ),
        )
        for n in range(5)
    ]
    result = {
        row.doc_id: row
        for row in lines.dedup_lines(
            make_parquet_df(spark, docs), keep="last"
        ).collect()
    }
    assert [result[n].n_dropped for n in range(5)] == [1, 1, 1, 1, 0]
    assert (result[0].text, result[4].text) == (short_line, docs[4][1])


def test_bloom_filter_false_positives_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(
        lines,
        "_twice_seen",
        lambda hashes, _, build=lines._twice_seen: build(hashes, 0),
    )
    docs = generate_edge_case_documents(2)
    expected = brute_force.remove_shared_lines(docs, 40, 5, min)
    assert assert_same_rows(
        lines.dedup_lines(make_parquet_df(spark, docs)).collect(), expected
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_duplicate_free_documents_and_their_lines_are_not_shuffled(
    spark, settings, monkeypatch, broadcast_bytes
):
    def collect_with_metrics(df):
        rows = df.collect()
        shuffle_records.extend(
            get_metric_values(df, "Exchange", "shuffleRecordsWritten")
        )
        shuffle_bytes.extend(get_metric_values(df, "Exchange", "dataSize"))
        return rows

    def settle_with_metrics(df, original_settle=lines.settle, **kwargs):
        collect_with_metrics(df)
        return original_settle(df, **kwargs)

    rng = random.Random(0)
    shuffle_records = []
    shuffle_bytes = []
    texts = ["\n".join(rng.randbytes(200).hex() for _ in range(5)) for _ in range(1000)]
    docs = [
        (n, text if n % 100 else f"{text}\n{FOOTER}") for n, text in enumerate(texts)
    ]
    monkeypatch.setattr(lines, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(lines, "settle", settle_with_metrics)
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = lines.dedup_lines(make_parquet_df(spark, docs))
        assert assert_same_rows(
            collect_with_metrics(result),
            brute_force.remove_shared_lines(docs, 40, 5, min),
        )
    assert (
        0 < max(shuffle_records) < len(docs) / 10
        and sum(shuffle_bytes) < sum(map(len, texts)) / 5
    )
    assert result.sparkSession is spark


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
@pytest.mark.parametrize("docs", [[], [(None, None)]])
def test_handles_empty_input_and_null_documents(
    spark, monkeypatch, docs, broadcast_bytes
):
    monkeypatch.setattr(lines, "MAX_BROADCAST_BYTES", broadcast_bytes)
    assert assert_same_rows(
        lines.dedup_lines(make_parquet_df(spark, docs)).collect(),
        [(*doc, 1, 0) for doc in docs],
    )


def test_shrunk_bloom_filter_has_no_false_negatives_and_few_false_positives():
    members, non_members = np.random.default_rng(0).integers(
        0, 2**64, (2, 20_000), np.uint64
    )
    bloom_filter = BloomFilter.with_capacity(1_000_000)
    bloom_filter.add(members)
    bloom_filter.shrink()
    assert bloom_filter.words.nbytes < 4 * len(members)
    assert (
        bloom_filter.may_hold(members).all()
        and bloom_filter.may_hold(non_members).mean() < 0.02
    )
