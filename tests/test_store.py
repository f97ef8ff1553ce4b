import shutil
from dataclasses import replace
from itertools import pairwise

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from termlake.schema import EDGES, TERMS, Table
from termlake.sources import store as store_module
from termlake.sources.store import ConcurrentWriteError, Store
from termlake.sources.tables import TableReader
from termlake.workspace import save_scratch
from tests.building import make_df, term
from tests.comparing import bag, get_executed_plan

NOTES = Table("notes", {"key": "int", "text": "string"}, key=("key",))


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store.create(
        spark,
        tmp_path / "a store",
        {NOTES: make_df(spark, NOTES, [(1, "a"), (2, "b")])},
    )


def test_draft_is_isolated_until_published(spark, store):
    initial_snapshot = store.current()
    draft = store.draft()
    draft.upsert(NOTES, make_df(spark, NOTES, [(2, None), (3, "c")]))
    expected = bag([(1, "a"), (2, None), (3, "c")])
    assert bag(draft.read(NOTES)) == expected
    assert bag(store.current().read(NOTES)) == bag([(1, "a"), (2, "b")])
    draft.publish()
    assert bag(Store(spark, store.folder.path).current().read(NOTES)) == expected
    assert bag(store.at(initial_snapshot.version).read(NOTES)) == bag(
        [(1, "a"), (2, "b")]
    )


def test_failed_write_leaves_store_usable(spark, store):
    with pytest.raises(PySparkException):
        store.draft().replace(
            NOTES,
            spark.range(4).selectExpr(
                "int(id) AS key", "string(assert_true(id < 3)) AS text"
            ),
        )
    draft = store.draft()
    draft.append(NOTES, make_df(spark, NOTES, [(3, "c")]))
    assert draft.publish().read(NOTES).count() == 3


def test_rejects_second_concurrent_writer(store):
    first_draft = store.draft()
    second_draft = store.draft()
    first_draft.publish()
    with pytest.raises(ConcurrentWriteError):
        second_draft.publish()


def test_create_fails_if_store_exists(spark, store):
    with pytest.raises(FileExistsError):
        Store.create(spark, store.folder.path, {NOTES: make_df(spark, NOTES, [])})


def test_compaction_preserves_write_order_and_limits_folder_count(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 4)
    expected = {1: "a", 2: "b"}
    for step in range(9):
        draft = store.draft()
        key = 10 + step if step % 3 == 0 else [1, 10, 13][step % 4 % 3]
        (draft.upsert if key in expected or step % 3 else draft.append)(
            NOTES, make_df(spark, NOTES, [(key, str(step))])
        )
        expected[key] = str(step)
        notes_df = draft.publish().read(NOTES)
        assert bag(notes_df) == bag(expected.items())
        assert len({path.rsplit("/", 1)[0] for path in notes_df.inputFiles()}) <= 4


def test_last_id_accounts_for_orphaned_references_and_deleted_rows(spark, tmp_path):
    store = Store.create(
        spark,
        tmp_path,
        {
            TERMS: make_df(spark, TERMS, [term(5)]),
            EDGES: make_df(spark, EDGES, [(2, 5, 90, None)]),
        },
    )
    draft = store.draft()
    draft.replace(EDGES, make_df(spark, EDGES, []))
    snapshot = draft.publish()
    assert (snapshot.last_id(TERMS), snapshot.last_id(EDGES)) == (90, 2)


def test_copied_store_is_readable_as_data_directory(spark, store, tmp_path):
    reader = TableReader(spark, shutil.copytree(store.folder.path, tmp_path / "copy"))
    assert bag(reader.read(NOTES)) == bag([(1, "a"), (2, "b")])
    assert all("/copy/" in path for path in reader.read(NOTES).inputFiles())
    with pytest.raises(FileNotFoundError, match="terms"):
        reader.read(TERMS)


def test_small_upserts_are_compacted_without_rewriting_base_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 3)
    store = Store.create(
        spark,
        tmp_path,
        {NOTES: make_df(spark, NOTES, [(n, "old") for n in range(100)])},
    )
    base_files = set(store.current().read(NOTES).inputFiles())
    draft = store.draft()
    for step in range(5):
        draft.upsert(NOTES, make_df(spark, NOTES, [(step % 3, str(step))]))
    notes_df = draft.publish().read(NOTES)
    assert base_files < set(notes_df.inputFiles())
    assert bag(notes_df) == bag(
        [(0, "3"), (1, "4"), (2, "2"), *((n, "old") for n in range(3, 100))]
    )


@pytest.mark.parametrize("pushed_keys", [0, 100])
def test_read_matching_filters_only_for_small_batches(
    spark, tmp_path, monkeypatch, pushed_keys
):
    monkeypatch.setattr(store_module, "MAX_PUSHED_KEYS", pushed_keys)
    snapshot = Store.create(
        spark, tmp_path, {NOTES: make_df(spark, NOTES, [(n, "") for n in range(100)])}
    ).current()
    small_batch, large_batch = (
        save_scratch(make_df(spark, "wanted int", [(n,) for n in range(size)]))
        for size in (3, 50)
    )
    assert snapshot.read_matching(NOTES, "key", small_batch, "wanted").count() == 3
    assert snapshot.read_matching(NOTES, "key", large_batch, "wanted").count() == 100


def test_unbucketed_table_files_have_disjoint_key_ranges(
    spark, tmp_path, many_partitions
):
    unbucketed_table = replace(TERMS, bucket_by=())
    terms_df = make_df(spark, TERMS, map(term, range(500))).repartition(4)
    snapshot = Store.create(spark, tmp_path, {unbucketed_table: terms_df}).current()
    file_stats_df = (
        snapshot.read(unbucketed_table)
        .groupBy(F.input_file_name())
        .agg(F.min("term_id"), F.max("term_id"))
    )
    key_ranges = sorted(row[1:] for row in file_stats_df.collect())
    assert len(key_ranges) > 1 and all(
        previous[1] < current[0] for previous, current in pairwise(key_ranges)
    )


@pytest.mark.parametrize(
    "layout", [TERMS, replace(TERMS, bucket_by=())], ids=["bucketed", "plain"]
)
def test_read_matching_uses_predicate_pushdown_for_few_keys(spark, tmp_path, layout):
    snapshot = Store.create(
        spark, tmp_path, {layout: make_df(spark, TERMS, map(term, range(500)))}
    ).current()
    matched_df = snapshot.read_matching(
        TERMS, "term_id", save_scratch(make_df(spark, TERMS, [term(7)]))
    )
    assert (
        "EqualTo(term_id,T:7)" in get_executed_plan(matched_df)
        and matched_df.count() == 1
    )


def test_large_table_is_compacted_when_patch_rows_exceed_base_rows(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MIN_ROWS_WORTH_REWRITING", 1)
    draft = store.draft()
    draft.upsert(NOTES, make_df(spark, NOTES, [(2, "x"), (3, "x")]))
    assert "Join" in get_executed_plan(draft.read(NOTES))
    draft.upsert(NOTES, make_df(spark, NOTES, [(3, "y")]))
    assert "Join" not in get_executed_plan(draft.read(NOTES))
    assert bag(draft.publish().read(NOTES)) == bag([(1, "a"), (2, "x"), (3, "y")])


def test_draft_rebases_only_over_changes_to_other_tables(spark, store):
    draft = store.draft()
    unrelated_draft = store.draft()
    conflicting_draft = store.draft()
    for writer in (draft, conflicting_draft):
        writer.append(NOTES, make_df(spark, NOTES, [(3, "c")]))
    unrelated_draft.append(TERMS, make_df(spark, TERMS, [term(1)]))
    snapshot = draft.carried_onto(unrelated_draft.publish(), [NOTES]).publish()
    assert (snapshot.read(NOTES).count(), snapshot.read(TERMS).count()) == (3, 1)
    with pytest.raises(ConcurrentWriteError):
        conflicting_draft.carried_onto(snapshot, [NOTES])
