"""Test the cost of merges, deletes and filtered reads using executed plan metrics, with auto-broadcast disabled."""

import shutil
from collections import Counter
from dataclasses import replace
from random import Random

import pytest
from pyspark.sql import functions as F

from termlake.metrics import get_metric_values
from termlake.operators import narrowing
from termlake.plans import maintenance, merging
from termlake.schema import CATALOG_TABLES, EDGES, SYNONYMS, TERMS, Table
from termlake.sources import store as store_module
from termlake.sources.store import Store
from termlake.workspace import save_scratch
from tests.building import DELIVERED_AT, STORED_AT, make_df, iri_of, term
from tests.comparing import bag, get_executed_plan

SIZE, BUCKETS = 12_000, 12
NOTES = Table(
    "notes", {"key": "int", "text": "string"}, key=("key",), bucket_by=("key",)
)


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory) -> str:
    """Create a store with terms 0 to 11,999 in a chain, skewed so that term 1 has a third of all synonyms."""
    tables = {
        TERMS: [term(n, content_hash="stored") for n in range(SIZE)],
        SYNONYMS: [(n, n if n % 3 else 1, f"name {n}") for n in range(SIZE)],
        EDGES: [(n, n, n - 1) for n in range(1, SIZE)],
    }
    dfs = {table: make_df(spark, table, rows) for table, rows in tables.items()}
    return Store.create(
        spark, tmp_path_factory.mktemp("store"), dfs, SIZE // BUCKETS
    ).folder.path


@pytest.fixture
def store(spark, original, tmp_path, settings):
    with settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "16",
        }
    ):
        yield Store(spark, shutil.copytree(original, tmp_path / "a curator's store"))


def get_max_shuffle_records(executed_df) -> int:
    return max(get_metric_values(executed_df, "Exchange", "shuffleRecordsWritten"))


@pytest.mark.parametrize("patched", [False, True])
def test_upsert_shuffles_only_the_batch(spark, store, patched):
    draft = store.draft()
    ids = {n: n for n in range(SIZE)}
    if patched:
        draft.upsert(
            TERMS,
            make_df(
                spark, TERMS, [term(0, label="patched"), term(77_777, f"T:{SIZE}")]
            ),
        )
        ids[SIZE] = 77_777
    batch_df = make_df(
        spark, TERMS, [term(n, label="new") for n in range(0, SIZE + 1000, 100)]
    )
    upserts_df = merging.prepare_term_upserts(draft, batch_df, 130, DELIVERED_AT)
    rows = upserts_df.collect()
    assert bag(
        (row.id, row.term_id, row.created_at)
        for row in rows
        if row.outcome == "updated"
    ) == bag((ids[n], f"T:{n}", STORED_AT) for n in ids if n % 100 == 0)
    assert (
        len({row.id for row in rows}) == 130
        and get_max_shuffle_records(upserts_df) <= 130
    )
    assert "Bucketed: true" in get_executed_plan(upserts_df)


def test_hash_comparison_and_insert_shuffle_only_the_batch(spark, store, monkeypatch):
    def record_shuffle_size(df):
        df.collect()
        shuffle_sizes.append(get_max_shuffle_records(df))
        return df

    shuffle_sizes, draft = [], store.draft()
    monkeypatch.setattr(merging, "materialize", record_shuffle_size)
    monkeypatch.setattr(
        draft, "append", lambda table, df, at_most: record_shuffle_size(df)
    )
    entries = [
        *((f"T:{n}", "stored") for n in range(100)),
        ("T:5", "other"),
        ("T:200", "other"),
        ("T:new", "stored"),
    ]
    changed_df = merging.drop_unchanged_entries(
        draft, make_df(spark, "term_id string, content_hash string", entries), 103
    )
    assert bag(changed_df) == bag(entries[100:])
    batch_df = make_df(
        spark,
        "term_id bigint, synonym string",
        [(1, f"name {n}") for n in range(0, 300, 3)] + [(1, "x")],
    )
    assert bag(merging.add_absent(draft, SYNONYMS, batch_df, 101).drop("id")) == bag(
        [(1, "x", None)]
    )
    assert len(shuffle_sizes) == 2 and max(shuffle_sizes) <= 103


def test_small_lookup_scans_only_matching_buckets(spark, store):
    df = store.current().look_up(
        TERMS, make_df(spark, "term_id string", [("T:7",), ("T:none",)]), 2, "id"
    )
    assert bag(df) == bag([("T:7", (7,)), ("T:none", None)])
    assert (
        "dynamicpruning" in get_executed_plan(df)
        and sum(get_metric_values(df, "Scan parquet", "numFiles")) <= 2
    )


def test_hot_term_does_not_skew_synonym_buckets(store):
    sizes = [
        size
        for _, size in store.current()
        .read(SYNONYMS)
        .groupBy(F.input_file_name())
        .count()
        .collect()
    ]
    assert len(sizes) == BUCKETS and max(sizes) < 1.2 * SIZE / BUCKETS


def test_cascade_delete_rewrites_only_affected_buckets_and_commits_atomically(store):
    before, draft = store.current(), store.draft()
    deleted_df = maintenance.delete_terms(draft, "term_id = 'T:500'")
    expected = [
        ("terms", 500),
        ("term_synonyms", 500),
        ("term_edges", 500),
        ("term_edges", 501),
    ]
    assert bag(deleted_df) == bag((*row, "T:500") for row in expected)
    after = store.current()
    deleted_counts = Counter(name for name, _ in expected)
    assert after.version == before.version + 1
    for table in CATALOG_TABLES:
        old_df = before.read(table)
        new_df = after.read(table)
        assert (
            new_df.count()
            == after.size(table)
            == old_df.count() - deleted_counts[table.name]
        )
        assert (
            len(set(old_df.inputFiles()) - set(new_df.inputFiles()))
            <= deleted_counts[table.name]
        )
        assert (
            draft.rows_written[table.name]
            <= 1.2 * deleted_counts[table.name] * SIZE / BUCKETS
        )


@pytest.mark.parametrize(
    "first_layout", [NOTES, replace(NOTES, bucket_by=())], ids=["bucketed", "plain"]
)
def test_random_upserts_and_deletes_match_dict_model(
    spark, tmp_path, monkeypatch, first_layout
):
    monkeypatch.setattr(store_module, "MIN_ROWS_WORTH_REWRITING", 20)
    rng, expected = Random(4), dict.fromkeys(range(18), "first")
    store = Store.create(
        spark,
        tmp_path,
        {first_layout: make_df(spark, NOTES, expected.items())},
        rows_per_bucket=4,
    )
    for step, count in enumerate([-3, 6, 6, -9, 15, -4, -30, 5]):
        draft, rows = store.draft(), [
            (key, str(step)) for key in rng.sample(range(30), abs(count))
        ]
        if count > 0:
            draft.upsert(NOTES, make_df(spark, NOTES, rows), count)
            expected |= rows
        else:
            draft.delete(NOTES, save_scratch(make_df(spark, NOTES, rows)))
            expected = {
                key: text for key, text in expected.items() if key not in dict(rows)
            }
        snapshot, lookup_keys = draft.publish(), rng.sample(range(30), 8)
        assert bag(snapshot.read(NOTES)) == bag(expected.items())
        df = snapshot.look_up(
            NOTES, make_df(spark, "key int", zip(lookup_keys)), 8, "text"
        ).select("key", "stored.text")
        assert bag(df) == bag((key, expected.get(key)) for key in lookup_keys)


@pytest.mark.parametrize("step", [200, 20])
def test_runtime_filter_keeps_shuffle_close_to_batch_size(spark, store, step):
    ids = range(0, SIZE, step)
    original_conf = spark.conf.getAll
    iris = [None, *(iri_of(f"T:{n}") for n in ids)] * 2
    keys = narrowing.save_distinct_keys(make_df(spark, "iri string", zip(iris)), "iri")
    df = narrowing.filter_by_runtime_filter(store.current().read(TERMS), "iri", keys)
    assert sorted(row.id for row in df.collect()) == list(ids)
    assert (
        "might_contain" in get_executed_plan(df)
        and get_max_shuffle_records(df) < len(ids) + SIZE / 200
    )
    assert spark.conf.getAll == original_conf


def test_batch_too_large_to_broadcast_still_filters_patched_table(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_BROADCAST_ROWS", 250)
    draft = store.draft()
    draft.upsert(
        TERMS,
        make_df(spark, TERMS, [term(1, iri="moved"), term(9000, iri=iri_of("T:1"))]),
    )
    pairs = save_scratch(
        make_df(
            spark,
            "a string, b string",
            [(iri_of(f"T:{n}"), iri_of("T:0")) for n in range(300)],
        )
    )
    df = draft.read_matching(TERMS, "iri", pairs, "a", "b")
    assert df.sparkSession is spark and sorted(row.id for row in df.collect()) == [
        0,
        *range(2, 300),
        9000,
    ]
