"""Tests for a load's side effects on the store, beyond the rows covered by the SQL comparison tests."""

from datetime import datetime
from threading import Barrier, Event

import pytest

from termlake.operators.reports import with_child_lists
from termlake.plans import drills
from termlake.plans import load as load_module
from termlake.plans.load import mark_run_failed, load
from termlake.queries import loads, loads_sql
from termlake.schema import (
    CATALOG_TABLES,
    EDGES,
    FEED_PAGES,
    PARENT_DOCS,
    RUNS,
    STORED_TABLES,
    SYNONYMS,
    TERMS,
    XREFS,
)
from termlake.sources.store import Draft, Store
from termlake.sources.tables import TableReader
from termlake.workspace import run_concurrently
from tests.awkward import EdgeCaseDataGenerator
from tests.building import (
    STORED_AT,
    entry,
    iri_of,
    make_response_body,
    page,
    make_parent_doc,
    term,
    write_tables,
)
from tests.comparing import assert_matches_sql, bag, get_executed_plan

NOW = datetime(2025, 3, 1)


def mesh(*mesh_ids: str) -> dict:
    return {"database_cross_reference": [f"MSH:{mesh_id}" for mesh_id in mesh_ids]}


@pytest.fixture
def setup(spark, tmp_path):
    """Return a factory that seeds a store with term T:1 and an orphaned synonym, and lands the given feed entries."""

    def make_store_and_landing(*entries: dict) -> tuple[Store, TableReader]:
        tables = {
            TERMS: [term(1)],
            SYNONYMS: [(1, 20_000, "orphan", None)],
            RUNS: [(7, STORED_AT, None, "full", "running")],
            FEED_PAGES: [page(0, make_response_body(list(entries), 0, 2))],
            PARENT_DOCS: [make_parent_doc("T:2", "T:1", "T:404")],
        }
        landing = TableReader(spark, write_tables(tmp_path / "data", tables))
        return (
            Store.create(spark, tmp_path / "store", landing.pick(*STORED_TABLES)),
            landing,
        )

    return make_store_and_landing


def read_catalog_rows(snapshot) -> list:
    return [bag(snapshot.read(table)) for table in CATALOG_TABLES]


def new_runs(store: Store) -> list:
    return (
        store.current()
        .read(RUNS)
        .filter("execution_id > 7")
        .orderBy("execution_id")
        .collect()
    )


def test_load_writes_all_tables_run_log_and_reports(spark, setup):
    store, landing = setup(
        entry("T:2", label="early", synonyms=[" b ", "a"], annotation=mesh("D1")),
        entry("T:2", synonyms=["b"], annotation=mesh("D2")),
        entry("T:2", label=" late ", annotation=mesh("")),
        entry("T:1"),
        entry("T:3", label=" "),
    )
    statuses_during_load = []
    load(
        store,
        landing,
        "full",
        run_time=NOW,
        before_write=lambda table: statuses_during_load.append(
            new_runs(store)[0].status
        ),
    )

    published = store.current()
    terms = with_child_lists(published.catalog()).select(
        "term_id",
        "label",
        "created_at",
        "updated_at",
        "synonyms",
        "parents",
        "mesh_ids",
    )
    assert bag(terms) == bag(
        [
            ("T:1", "label T:1", STORED_AT, NOW, [], [], []),
            ("T:2", "late", NOW, NOW, ["a", "b"], ["T:1"], ["D2"]),
        ]
    )
    assert published.read(TERMS).filter("id > 20000").count() == 1
    assert (
        published.read(EDGES).first().relationship_type,
        published.read(XREFS).first().source_db,
    ) == ("is_a", "MSH")
    [run] = new_runs(store)
    assert statuses_during_load == ["running"] * 4
    assert (
        run[3:] == ("full", "success", 5, 1, 3, 1, None)
        and run.completed_at > run.started_at == NOW
    )
    reports_dir = store.folder / f"runs/{run.execution_id}"
    rejected_df = spark.read.parquet(f"{reports_dir}/rejected_entries")
    assert bag(rejected_df.select("term_id", "pos", "missing_fields")) == bag(
        [("T:3", 4, "label")]
    )
    assert bag(
        spark.read.parquet(f"{reports_dir}/feed_audit").select("end_reason", "complete")
    ) == bag([("absent", False)])


def test_repeated_incremental_load_does_not_rewrite_catalog(setup):
    store, landing = setup(entry("T:1"), entry("T:2", synonyms=["a"]))
    load(store, landing, "incremental")
    first_snapshot = store.current()
    run = load(store, landing, "incremental").run
    assert (run.terms_fetched, run.terms_skipped) == (2, 2)
    for table in CATALOG_TABLES:
        assert set(store.current().read(table).inputFiles()) == set(
            first_snapshot.read(table).inputFiles()
        )


@pytest.mark.parametrize(
    "offender, rule",
    [
        (entry("T:3", iri=iri_of("T:1")), "terms.iri_not_unique"),
        (entry("T:" + "9" * 49), "terms.term_id_too_long"),
        (entry("T:1", annotation=mesh("D" * 51)), "term_xrefs.mesh_id_too_long"),
    ],
)
def test_constraint_violation_fails_entire_run(setup, offender, rule):
    store, landing = setup(entry("T:2", synonyms=["a"]), offender)
    before = store.current()
    result = load(store, landing, "full")
    [run] = new_runs(store)
    assert (run.status, run.terms_fetched, run.error_message) == (
        "failed",
        2,
        f"{rule}: 1",
    )
    assert result.outcomes.isEmpty() and read_catalog_rows(
        store.current()
    ) == read_catalog_rows(before)


def test_iri_can_be_reassigned_to_another_term(setup):
    store, landing = setup(
        entry("T:3", iri=iri_of("T:1")), entry("T:1", iri="http://terms.example/moved")
    )
    assert load(store, landing, "full").run.status == "success"


def test_interrupted_load_is_logged_and_leaves_catalog_unchanged(setup):
    def interrupt(table):
        if table is EDGES:
            raise KeyboardInterrupt

    store, landing = setup(entry("T:2", synonyms=["a"]))
    before = store.current()
    with pytest.raises(KeyboardInterrupt):
        load(store, landing, "incremental", before_write=interrupt)
    [run] = new_runs(store)
    assert (run.status, run.terms_inserted) == (
        "failed",
        1,
    ) and "KeyboardInterrupt" in run.error_message
    assert read_catalog_rows(store.current()) == read_catalog_rows(before)


def test_crashed_run_stays_running_until_marked_failed(setup, monkeypatch):
    def simulate_crash(_):
        monkeypatch.setattr(Draft, "publish", simulate_crash)
        raise SystemExit

    store, landing = setup(entry("T:2"))
    with pytest.raises(SystemExit):
        load(store, landing, "full", before_write=simulate_crash)
    monkeypatch.undo()
    assert [run.status for run in new_runs(store)] == ["running"]
    load(store, landing, "full")
    assert [run.status for run in new_runs(store)] == ["running", "success"]
    mark_run_failed(store, 8)
    assert bag(
        store.current().read(RUNS).select("execution_id", "status", "error_message")
    ) == bag([(7, "running", None), (8, "failed", "abandoned"), (9, "success", None)])
    with pytest.raises(ValueError, match="not open"):
        mark_run_failed(store, 9)


def test_concurrent_loads_both_succeed_without_lost_updates(
    spark, setup, tmp_path, monkeypatch
):
    def check_and_wait(*args, original_check=load_module.Load._check):
        original_check(*args)
        if not barrier_released.is_set():
            barrier.wait(timeout=300)

    barrier_released = Event()
    barrier = Barrier(2, barrier_released.set)
    monkeypatch.setattr(load_module.Load, "_check", check_and_wait)
    store, landing_a = setup(entry("T:2", synonyms=["a"]), entry("T:3"))
    pages = [
        page(0, make_response_body([entry("T:2", synonyms=["b"]), entry("T:4")], 0, 1))
    ]
    landing_b = TableReader(
        spark, write_tables(tmp_path / "other", {FEED_PAGES: pages})
    )
    run_concurrently(
        spark,
        lambda: load(store, landing_a, "incremental"),
        lambda: load(store, landing_b, "full"),
    )

    terms = with_child_lists(store.current().catalog()).select("term_id", "synonyms")
    assert bag(terms) == bag(
        [("T:1", []), ("T:2", ["a", "b"]), ("T:3", []), ("T:4", [])]
    )
    run_stats = sorted(
        (run.status, run.terms_inserted, run.terms_updated) for run in new_runs(store)
    )
    assert run_stats == [("success", 1, 1), ("success", 2, 0)]


def test_reading_terms_after_full_load_requires_no_join(setup):
    store, landing = setup(entry("T:2"))
    terms = load(store, landing, "full").published.read(TERMS)
    assert terms.count() == 2 and "Join" not in get_executed_plan(terms)


@pytest.fixture
def huge_store(monkeypatch):
    """Raise the small-batch threshold so every load counts as small relative to its target tables."""
    monkeypatch.setattr("termlake.sources.store.SMALL_BATCH_SHARE", 1000)


def test_small_batch_load_matches_reference_sql(spark, tmp_path, huge_store):
    data_dir = write_tables(tmp_path, EdgeCaseDataGenerator(seed=1).tables())
    result = loads.load_incremental(spark, data_dir)
    assert not result.filter("outcome = 'updated'").isEmpty()
    assert_matches_sql(result, loads_sql.LOAD_INCREMENTAL_SQL, data_dir)


def test_small_batch_load_rejects_iri_conflict_with_term_outside_batch(
    setup, huge_store
):
    store, landing = setup(entry("T:3", iri=iri_of("T:1")))
    assert (
        load(store, landing, "incremental").run.error_message
        == "terms.iri_not_unique: 1"
    )


def test_restart_writes_edges_missed_by_interrupted_run(setup):
    store, landing = setup(entry("T:2", annotation=mesh("D1")))
    published = drills.simulate_load_restart(store, landing, NOW)
    assert [(run.execution_id, run.status) for run in new_runs(store)] == [
        (8, "failed"),
        (9, "success"),
    ]
    assert (published.read(EDGES).count(), published.read(XREFS).count()) == (1, 1)


@pytest.mark.parametrize("options", [{"mode": "FULL"}, {"limit": -1}])
def test_invalid_options_are_rejected_before_any_write(spark, tmp_path, options):
    with pytest.raises(ValueError):
        load(Store(spark, tmp_path / "store"), TableReader(spark, tmp_path), **options)
    assert not (tmp_path / "store").exists()
