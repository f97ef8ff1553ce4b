"""Shuffle volume of term descriptions during loads, with auto-broadcast joins disabled. All data is synthetic.

The crawl is small enough that each read shuffles its pages, adding ``TOTAL_TEXT_SIZE`` per read.
"""

from hashlib import sha256

import pytest

from termlake.metrics import get_metric_values
from termlake.operators.comparison import compare
from termlake.plans import drills, merging
from termlake.plans.load import Load, load
from termlake.plans.maintenance import diff_snapshots
from termlake.plans.mirror import mirror
from termlake.schema import EDGES, FEED_PAGES, PARENT_DOCS, STORED_TABLES, TERMS
from termlake.sources import store as store_module
from termlake.sources.store import Store
from termlake.sources.tables import TableReader
from tests.building import (
    at,
    entry,
    make_df,
    make_response_body,
    page,
    make_parent_doc,
    term,
    write_tables,
)
from tests.comparing import bag
from tests.shuffling import shuffles

SIZE, TEXT = 400, "long " * 2000 + "text"
TOTAL_TEXT_SIZE = SIZE * len(TEXT)


@pytest.fixture
def data(spark, tmp_path, settings):
    """Terms with long descriptions. The feed omits the first term, relabels the second and adds a new one."""
    hashes = (sha256(f"label T:{n}|{TEXT}||".encode()).hexdigest() for n in range(SIZE))
    terms = [
        term(n, description=TEXT, content_hash=content_hash)
        for n, content_hash in enumerate(hashes)
    ]
    entries = [entry(f"T:{n}", description=TEXT) for n in range(1, SIZE + 1)]
    entries[0]["label"] = "another"
    data_dir = write_tables(
        tmp_path / "data",
        {TERMS: terms, FEED_PAGES: [page(0, make_response_body(entries, 0, 1))]},
    )
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield TableReader(spark, data_dir)


@pytest.fixture
def store(spark, tmp_path, data):
    return Store.create(
        spark, tmp_path / "store", data.pick(*STORED_TABLES), rows_per_bucket=SIZE // 4
    )


def test_full_load_shuffles_text_once_and_idempotency_check_shuffles_none(store, data):
    with shuffles("dataSize") as shuffle_sizes:
        counts_df = drills.check_full_load_idempotency(store, data, at(1), at(2))
    assert ("terms", SIZE, SIZE + 1, SIZE + 1, SIZE) in bag(counts_df)
    assert sum(shuffle_sizes) < 4.5 * TOTAL_TEXT_SIZE
    assert (
        sum(get_metric_values(counts_df, "Exchange", "dataSize")) < TOTAL_TEXT_SIZE / 10
    )


def test_incremental_load_does_not_shuffle_unchanged_text(store, data, monkeypatch):
    monkeypatch.setattr(merging, "MIN_ENTRIES_WORTH_SIEVING", SIZE)
    with shuffles("dataSize") as shuffle_sizes:
        run = load(store, data, "incremental").run
    assert (run.terms_inserted, run.terms_updated, run.terms_skipped) == (
        1,
        1,
        SIZE - 2,
    )
    assert sum(shuffle_sizes) < 1.5 * TOTAL_TEXT_SIZE


def test_mirror_shuffles_text_once_and_snapshot_diff_uses_hashes(store, data):
    before = store.current()
    with shuffles("dataSize") as mirror_shuffle_sizes:
        after = mirror(store, data).published
    with shuffles("dataSize") as diff_shuffle_sizes:
        changes_df = diff_snapshots(before, after).select("term_id", "action")
    assert bag(changes_df) == bag(
        [("T:0", "deleted"), ("T:1", "updated"), (f"T:{SIZE}", "inserted")]
    )
    assert (
        sum(mirror_shuffle_sizes) < 2.8 * TOTAL_TEXT_SIZE
        and sum(diff_shuffle_sizes) < 1.5 * TOTAL_TEXT_SIZE
    )


def test_load_with_write_conflict_reads_parents_once_and_shuffles_no_stored_text(
    store, data, monkeypatch
):
    def spy_read_parents(self, accepted):
        modes.append(self.run.execution_mode)
        return original_read_parents(self, accepted)

    modes = []
    original_read_parents = Load._read_parents
    monkeypatch.setattr(Load, "_read_parents", spy_read_parents)
    monkeypatch.setattr(merging, "MIN_ENTRIES_WORTH_SIEVING", SIZE)
    with shuffles("dataSize") as shuffle_sizes:
        drills.simulate_concurrent_loads(store, data, at(1), at(2))
    assert (
        modes == ["incremental", "full"] and sum(shuffle_sizes) < 4.5 * TOTAL_TEXT_SIZE
    )
    assert bag(store.current().read(TERMS).select("term_id")) == bag(
        (f"T:{n}",) for n in range(SIZE + 1)
    )


def test_catalog_comparison_after_upsert_does_not_shuffle_text(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MIN_ROWS_WORTH_SIEVING", SIZE)
    before, draft = store.current(), store.draft()
    draft.upsert(
        TERMS, make_df(spark, TERMS, [term(n) for n in range(0, SIZE + 1, 20)])
    )
    with shuffles("dataSize") as shuffle_sizes:
        counts = compare(before.catalog(), draft.publish().catalog()).counts
    assert counts == {
        "equal": SIZE - 20,
        "only_first": 0,
        "only_second": 1,
        "differs": 20,
    }
    assert sum(shuffle_sizes) < TOTAL_TEXT_SIZE / 2


def test_restarted_load_does_not_shuffle_unneeded_parent_docs(spark, tmp_path, store):
    parent_docs = [make_parent_doc(f"T:{n}", "T:0", TEXT) for n in range(SIZE)]
    crawl = {
        FEED_PAGES: [page(0, make_response_body([entry("T:1")], 0, 1))],
        PARENT_DOCS: parent_docs,
    }
    with shuffles("dataSize") as shuffle_sizes:
        published = drills.simulate_load_restart(
            store, TableReader(spark, write_tables(tmp_path / "crawl", crawl)), at(1)
        )
    assert bag(published.read(EDGES).select("child_id", "parent_id")) == bag([(1, 0)])
    assert sum(shuffle_sizes) < TOTAL_TEXT_SIZE / 2
