"""Tests for mirroring a crawl, checked against hand-computed expected changes."""

from datetime import datetime
from hashlib import sha256

import pytest

from termlake.operators.integrity import verify_integrity
from termlake.plans.maintenance import diff_snapshots
from termlake.plans.mirror import mirror
from termlake.schema import (
    CATALOG_TABLES,
    EDGES,
    FEED_PAGES,
    PARENT_DOCS,
    STORED_TABLES,
    SYNONYMS,
    TERMS,
    XREFS,
)
from termlake.sources.store import Store
from termlake.sources.tables import TableReader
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
from tests.comparing import bag

NOW = datetime(2025, 3, 1)


def make_term_with_feed_hash(number: int, synonyms: str = "") -> dict:
    return term(
        number,
        content_hash=sha256(f"label T:{number}||{synonyms}|".encode()).hexdigest(),
    )


@pytest.fixture
def setup(spark, tmp_path):
    def make_store_and_landing(*extra_entries: dict) -> tuple[Store, TableReader]:
        entries = [
            entry(
                "T:1",
                synonyms=["kept", "new"],
                annotation={"database_cross_reference": ["MSH:D2"]},
            ),
            entry("T:2", iri="moved"),
            entry("T:3", _links=None),
            entry("T:5", label=" "),
            entry("T:6", iri=iri_of("T:4")),
        ]
        tables = {
            TERMS: [
                make_term_with_feed_hash(1, "kept,new"),
                make_term_with_feed_hash(2),
                make_term_with_feed_hash(3),
                term(4),
                term(5),
                term(9, "CUT:9"),
            ],
            SYNONYMS: [
                (1, 1, "kept", "exact"),
                (2, 1, "stale"),
                (3, 4, "of a vanished"),
                (4, 5, "of a rejected"),
            ],
            EDGES: [
                (1, 1, 3),
                (2, 2, 1),
                (3, 2, 4),
                (4, 3, 1),
                (5, 9, 4),
                (6, 4, 404),
                (7, 1, 9),
            ],
            XREFS: [(1, 1, "D1"), (2, 9, "D1")],
            FEED_PAGES: [
                page(0, make_response_body([*entries, *extra_entries], 0, 1)),
                page(1, make_response_body([entry("CUT:1")]), "cut"),
            ],
            PARENT_DOCS: [
                make_parent_doc("T:1", "T:4", "CUT:9"),
                make_parent_doc("T:2", status=500),
            ],
        }
        reader = TableReader(spark, write_tables(tmp_path / "data", tables))
        return (
            Store.create(
                spark,
                tmp_path / "store",
                reader.pick(*STORED_TABLES),
                rows_per_bucket=2,
            ),
            reader,
        )

    return make_store_and_landing


def test_mirror_writes_only_changes_and_is_idempotent(setup):
    store, landing = setup()
    before = store.current()
    result = mirror(store, landing, NOW)
    after = result.published
    assert bag(diff_snapshots(before, after)) == bag(
        [
            ("terms", "T:2", "moved", "updated"),
            ("terms", "T:4", iri_of("T:4"), "deleted"),
            ("terms", "T:6", iri_of("T:4"), "inserted"),
            ("term_synonyms", "T:1", "new", "inserted"),
            ("term_synonyms", "T:1", "stale", "deleted"),
            ("term_synonyms", "T:4", "of a vanished", "deleted"),
            ("term_edges", "T:1", "T:3", "deleted"),
            ("term_edges", "T:1", "T:6", "inserted"),
            ("term_edges", "T:2", "T:4", "deleted"),
            ("term_edges", "T:3", "T:1", "deleted"),
            ("term_edges", "CUT:9", "T:4", "deleted"),
            ("term_xrefs", "T:1", "D1", "deleted"),
            ("term_xrefs", "T:1", "D2", "inserted"),
        ]
    )
    timestamps_df = (
        after.read(TERMS).filter("id < 3").select("id", "created_at", "updated_at")
    )
    assert bag(timestamps_df) == bag([(1, STORED_AT, STORED_AT), (2, STORED_AT, NOW)])
    assert (1, 1, "kept", "exact") in bag(after.read(SYNONYMS)) and verify_integrity(
        after.catalog()
    ).first().passed
    assert (
        result.run.terms_inserted,
        result.run.terms_updated,
        result.run.terms_skipped,
    ) == (1, 1, 3)
    assert [
        counts["rows_changed"]
        for counts in result.reports.read_json("report.json").values()
    ] == [3, 3, 6, 2]

    rerun_result = mirror(store, landing)
    assert all(
        not any(counts.values())
        for counts in rerun_result.reports.read_json("report.json").values()
    )
    for table in CATALOG_TABLES:
        assert set(rerun_result.published.read(table).inputFiles()) == set(
            after.read(table).inputFiles()
        )


def test_constraint_violation_also_blocks_deletes(setup):
    store, landing = setup(entry("T:7", iri=iri_of("CUT:9")))
    before = store.current()
    result = mirror(store, landing)
    assert (result.run.status, result.run.error_message) == (
        "failed",
        "terms.iri_not_unique: 1",
    )
    assert list(map(bag, store.current().catalog())) == list(map(bag, before.catalog()))
