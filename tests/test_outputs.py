"""Tests for the files that jobs write to their output directories."""

import json
from pathlib import Path

import pytest

from termlake.operators.integrity import verify_integrity
from termlake.queries import catalog, feeds, records, runs
from termlake.schema import (
    CHILD_TABLES,
    EDGES,
    FEED_PAGES,
    PARENT_DOCS,
    RECORDS,
    RUN_EVENTS,
    STORED_TABLES,
    SYNONYMS,
    TERMS,
    XREFS,
)
from termlake.sources.backup import RestoreError, back_up_tables, restore
from termlake.sources.store import Store
from termlake.sources.tables import TableReader
from tests.awkward import EdgeCaseDataGenerator
from tests.building import (
    at,
    iri_of,
    make_parent_url,
    page,
    make_parent_doc,
    make_record,
    term,
    write_tables,
)
from tests.comparing import bag


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    tables = {
        TERMS: [term(1), term(2), term(3, label="obsolete_three"), term(4)],
        SYNONYMS: [
            (1, 2, "kept", "exact"),
            (2, 2, "stale", None),
            (3, 3, "retired", None),
            (4, 9, "orphan", None),
        ],
        EDGES: [
            (1, 2, 1, "is_a"),
            (2, 3, 2, "is_a"),
            (3, 4, 3, "is_a"),
            (4, 4, 9, "is_a"),
        ],
        XREFS: [(1, 3, "D1", "MSH")],
        RECORDS: [
            *[make_record(1, "T:2", synonyms=["kept", "new"])] * 2,
            make_record(2, "T:5", synonyms=["of an unknown term"]),
            make_record(3, "T:6", label=None, synonyms=["as delivered "]),
            make_record(4, "T:7", execution_id=2, iri=iri_of("T:1")),
            make_record(5, "T:8", execution_id=2, iri=""),
        ],
        # The truncated response body is synthetic.
        FEED_PAGES: [
            page(0, '{"_embe'),
            page(0, "{}", attempt=2),
            page(1, None, status=500),
        ],
        PARENT_DOCS: [make_parent_doc("T:1"), make_parent_doc("T:2", status=404)],
        RUN_EVENTS: [
            (1, 1, "open", at(0), "full"),
            (2, 2, "open", at(0), "Full"),
            (3, 1, "close", at(1), None, "running"),
        ],
    }
    return write_tables(tmp_path_factory.mktemp("data"), tables)


def report(output_dir: Path) -> dict:
    return json.loads((output_dir / "report.json").read_text())


def written(spark, output_dir: Path, *columns: str):
    return bag(spark.read.parquet(str(output_dir)).select(*columns))


def test_publish_gate_rejects_entire_failed_delivery(spark, data_dir, tmp_path):
    errors_by_execution = {
        row.execution_id: row.error_message
        for row in records.publish_gate(spark, data_dir, tmp_path).collect()
    }
    assert errors_by_execution == {
        1: None,
        2: "1 terms would share their iri with another term",
    }
    assert written(spark, tmp_path / "accepted", "record_id") == bag([(1,), (2,)])
    assert written(spark, tmp_path / "held_back", "record_id") == bag([(4,), (5,)])
    assert written(spark, tmp_path / "delivery_log", "execution_id", "status") == bag(
        [(1, "success"), (2, "failed")]
    )


def test_invalid_input_is_quarantined(spark, data_dir, tmp_path):
    for query in (
        records.terms_rejects,
        feeds.feed_page_states,
        feeds.parent_docs_read,
        runs.run_log_merge,
    ):
        query(spark, data_dir, tmp_path)
    assert written(spark, tmp_path / "quarantine", "synonyms", "missing_fields") == bag(
        [(["as delivered "], "label"), (None, "iri")]
    )
    assert written(
        spark, tmp_path / "unreadable_bodies", "page_no", "attempt", "body"
    ) == bag([(0, 1, '{"_embe')])
    assert written(spark, tmp_path / "unanswered_urls", "url", "not_found") == bag(
        [(make_parent_url("T:2"), True)]
    )
    assert written(spark, tmp_path / "refused_events", "event_id") == bag([(2,), (3,)])


def test_upsert_preserves_existing_ids_and_assigns_higher_ids_to_new_terms(
    spark, data_dir, tmp_path
):
    ids = {
        row.term_id: row.id
        for row in records.terms_upsert(spark, data_dir, tmp_path).collect()
    }
    assert [ids[f"T:{n}"] for n in (1, 2, 3, 4)] == [1, 2, 3, 4]
    assert 4 < ids["T:5"] != ids["T:7"] > 4
    assert report(tmp_path) == {"inserted": 2, "updated": 1}


def test_inserted_synonyms_are_counted_and_assigned_higher_ids(
    spark, data_dir, tmp_path
):
    [inserted_row] = (
        records.synonyms_insert_ignore(spark, data_dir, tmp_path)
        .filter("added")
        .collect()
    )
    assert inserted_row.id > 4 and (inserted_row.term_id, inserted_row.synonym) == (
        2,
        "new",
    )
    assert report(tmp_path) == {"added": 1, "skipped": 2}


def read_ids_by_table(spark, output_dir: Path, tables) -> list:
    return [
        sorted(
            row.id
            for row in TableReader(spark, output_dir / "store").read(table).collect()
        )
        for table in tables
    ]


def test_cascade_delete_publishes_one_version_and_keeps_existing_orphans(
    spark, data_dir, tmp_path
):
    catalog.cascade_delete(spark, data_dir, tmp_path)
    assert read_ids_by_table(spark, tmp_path, (TERMS, *CHILD_TABLES)) == [
        [1, 2, 4],
        [1, 2, 4],
        [1, 4],
        [],
    ]
    assert Store(spark, tmp_path / "store").current().version == 1


def test_pruning_writes_remaining_rows(spark, data_dir, tmp_path):
    records.stale_children_prune(spark, data_dir, tmp_path)
    assert read_ids_by_table(spark, tmp_path, CHILD_TABLES) == [
        [1, 3, 4],
        [1, 2, 3, 4],
        [1],
    ]


def test_backup_restore_is_lossless_and_atomic(spark, tmp_path):
    original = TableReader(
        spark,
        write_tables(tmp_path / "data", EdgeCaseDataGenerator(seed=4).stored_tables()),
    )
    back_up_tables(spark, original.pick(*STORED_TABLES), tmp_path / "backup")
    restored = restore(Store(spark, tmp_path / "restored"), tmp_path / "backup")
    for table in STORED_TABLES:
        assert bag(restored.read(table)) == bag(original.read(table))

    (tmp_path / "backup/term_edges.jsonl/stray.json").write_text(
        '{"id": 999, "child_id": 1, "parent_id": 2}\n'
    )
    with pytest.raises(RestoreError, match="term_edges"):
        restore(Store(spark, tmp_path / "refused"), tmp_path / "backup")
    assert Store(spark, tmp_path / "refused").current().version == 0
