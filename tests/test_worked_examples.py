"""Test queries on a small synthetic catalog against manually calculated results."""

from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import pytest

from termlake import queries
from termlake.schema import (
    EDGES,
    FEED_PAGES,
    PARENT_DOCS,
    RECORDS,
    RUN_EVENTS,
    RUNS,
    SYNONYMS,
    TERMS,
    XREFS,
)
from tests.building import (
    at,
    entry,
    iri_of,
    make_response_body,
    page,
    make_parent_doc,
    make_record,
    term,
    write_tables,
)
from tests.comparing import bag


def digest(content: str) -> str:
    return sha256(content.encode()).hexdigest()


def make_xref_annotation(*references: str | None) -> dict:
    return {"database_cross_reference": list(references)}


A1, A2, A3, B4, NEW = map(iri_of, ("A:1", "A:2", "A:3", "B:4", "A:9"))
HEART = digest("Heart|A pump|cor|")
VALVE = digest("Valve|||")
LONG = "𝔸" * 51

UNCHANGED_HEART = make_record(
    2,
    " A:1 ",
    5,
    iri="moved",
    label="Heart ",
    description=[" A pump ", "ignored"],
    synonyms=["cor", None, ""],
    parent_refs=[f"link?iri={A3}&x", A2, "nowhere", ""],
    obo_xref=[
        {"database": "MeSH", "id": " D1"},
        {"database": "msh", "id": None},
        {"database": "X", "id": "D5"},
    ],
    annotation=make_xref_annotation("MSH:D1", "MSH:D2", "msh:D6", None),
)

TABLES = {
    TERMS: [
        term(1, "A:1", label="Heart", description="A pump", content_hash=HEART),
        term(2, "A:2", label="Organ", description="", content_hash="same"),
        term(3, "A:3", label="heart", description="The heart muscle, an ORGAN. Cor!"),
        term(4, "B:4", label="Heart muscle", content_hash="same"),
    ],
    SYNONYMS: [
        (1, 1, "cor"),
        (2, 2, "HEART", "t" * 50),
        (3, 99, "lost"),
        (4, 4, "Cor"),
    ],
    EDGES: [
        (1, 1, 2, "is_a"),
        (2, 3, 3, None),
        (3, 3, 2, "is_a"),
        (4, 4, 99, "is_a"),
        (5, 99, 3),
        (70, 99, 99),
    ],
    XREFS: [
        (1, 1, "D1", None),
        (2, 4, "D1", "MSH"),
        (3, 4, "D3", "MSH"),
        (4, 2, "D4", "MSH"),
        (80, 99, "D4", "MSH"),
    ],
    RECORDS: [
        make_record(1, "A:1", 5, label="Old heart", synonyms=[" cor", "cor", "Cor"]),
        UNCHANGED_HEART,
        UNCHANGED_HEART,
        make_record(
            3,
            "A:9",
            7,
            label="Valve",
            parent_refs=[A1, "nowhere"],
            annotation=make_xref_annotation(f"MSH:{LONG}"),
        ),
        make_record(4, "A:9", 6, label="Valve", parent_refs=[A1]),
        make_record(
            5, "a:3", 1, execution_id=2, iri=A3, synonyms=["x"], parent_refs=[A1, A2]
        ),
        make_record(
            6, "A:3", 1, execution_id=2, obo_xref=[{"database": "MSH", "id": "D7"}]
        ),
        make_record(7, "A:9", 9, execution_id=2, label=None, synonyms=[" "]),
        make_record(8, " ", 9, execution_id=2, iri=None, synonyms=["y"]),
    ],
    RUNS: [
        (1, at(0), at(9), "full", "success", 10, 1, 2, 7),
        (2, at(1), at(2), "full", "success", None, 3),
        (3, at(3), at(30), "incremental", "failed", 1, 1, 0, 0, "broke"),
        (4, at(3), None, "test", "running"),
        (5, at(4), None, "test", "success"),
        (6, at(40), None, "test", "running"),
    ],
    RUN_EVENTS: [
        (1, 7, "open", at(51), "test"),
        (2, 7, "open", at(50), "full"),
        (3, 4, "close", at(1), None, "failed", 5, None, None, None, "late"),
        (4, 4, "close", at(1), None, "success", 6),
        (5, 6, "close", at(60), None, "Success"),
        (5, 6, "close", at(60), None, "Success"),
        (6, 8, "open", at(61), None),
        (7, 8, "close", at(62), "m" * 21, "failed"),
    ],
    FEED_PAGES: [
        page(
            0,
            make_response_body(
                [
                    entry("A:1"),
                    entry("A:9", synonyms=["s", "t"]),
                    entry("A:2", label=""),
                ],
                0,
                2,
            ),
            "a",
        ),
        page(
            1,
            make_response_body(
                [entry("A:9", synonyms=["t", "s"]), entry("A:8"), entry("A:7")], 1, 2
            ),
            "a",
        ),
        page(
            0,
            make_response_body(
                [
                    entry("B:5"),
                    entry(
                        "A:1", label="Heart", description=["A pump"], synonyms=["cor"]
                    ),
                ]
            ),
            "b",
        ),
    ],
    PARENT_DOCS: [
        make_parent_doc("A:9", status=500),
        make_parent_doc("A:9", "A:1", "A:404", attempt=2),
        make_parent_doc("A:8", status=404),
        make_parent_doc("A:7", body="{"),
        make_parent_doc("A:1"),
    ],
}

REQUIRED_COLUMNS = {
    ("terms", 4): "id term_id iri label created_at updated_at",
    ("term_synonyms", 4): "id term_id synonym",
    ("term_edges", 6): "id child_id parent_id",
    ("term_xrefs", 5): "id term_id mesh_id",
    ("load_runs", 6): "execution_id started_at execution_mode status",
}

ORDERED_QUERIES = ("run_history_top", "table_counts")

# Maps each merge query to its target table and expected inserted rows, excluding their IDs.
EXPECTED_INSERTS = {
    "synonyms_insert_ignore": (SYNONYMS, [(1, "Cor", None)]),
    "edges_insert_ignore": (EDGES, [(3, 1, "is_a")]),
    "xrefs_insert_ignore": (XREFS, [(1, "D2", "MSH"), (3, "D7", "MSH")]),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected queries concurrently and yield futures for their rows, keyed by query name."""
    data_dir = write_tables(tmp_path_factory.mktemp("examples"), TABLES)
    queries_by_name = queries.get_queries_by_name()
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, data_dir).collect(), queries_by_name[name]
            )
            for name in selected_names
        }


@pytest.mark.parametrize("name", EXPECTED_INSERTS)
def test_merge_preserves_existing_rows_and_assigns_higher_ids_to_inserts(results, name):
    (table, expected), rows = EXPECTED_INSERTS[name], results[name].result()
    assert bag(row[:4] for row in rows if not row.added) == bag(
        (*row, None)[:4] for row in TABLES[table]
    )
    assert bag(row[1:4] for row in rows if row.added) == bag(expected)
    assert len({row.id for row in rows}) == len(rows)
    assert min(row.id for row in rows if row.added) > max(
        row[0] for row in TABLES[table]
    )
