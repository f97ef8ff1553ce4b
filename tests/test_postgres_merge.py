"""Tests that run the generated PostgreSQL scripts against a database. All data is synthetic.

An in-process DuckDB database substitutes for PostgreSQL. The merge statements run unmodified. Only psql
meta-commands and CREATE TABLE clauses that DuckDB does not support are replaced.
"""

import re
from pathlib import Path

import duckdb
import pytest

from termlake import cli
from termlake.plans import duplicates, maintenance
from termlake.queries import RUN_TIME
from termlake.queries.loads import load_postgres_upsert
from termlake.schema import (
    EDGES,
    FEED_PAGES,
    PARENT_DOCS,
    RUNS,
    STORED_TABLES,
    SYNONYMS,
    TERMS,
    XREFS,
)
from termlake.sources import postgres
from termlake.sources.store import Store
from termlake.sources.tables import TableReader
from tests.building import (
    STORED_AT,
    at,
    entry,
    make_df,
    iri_of,
    make_response_body,
    page,
    make_parent_doc,
    term,
    write_tables,
)
from tests.comparing import bag

SPECIAL_CHARS_TEXT = "two\nlines\tand a \\N"

STORED_ROWS = {
    TERMS: [term(1), term(2)],
    SYNONYMS: [(1, 1, "known", "exact"), (2, 99, "of a missing term", None)],
    EDGES: [(1, 2, 1, "is_a"), (2, 2, 99, "is_a")],
    XREFS: [(1, 2, "Z1", None)],
    RUNS: [
        {
            "execution_id": 1,
            "started_at": at(0),
            "execution_mode": "full",
            "status": "running",
        }
    ],
}
FEED_ENTRIES = [
    entry("T:1", label=SPECIAL_CHARS_TEXT, synonyms=["known", "new"]),
    entry("T:3", description=[""], obo_xref=[{"database": "MSH", "id": "Z3"}]),
]
CRAWL_ROWS = {
    FEED_PAGES: [page(0, make_response_body(FEED_ENTRIES, 0, 1))],
    PARENT_DOCS: [make_parent_doc("T:3", "T:2", "T:unknown")],
}

CHILD_ROWS_SQL = """
    SELECT t.term_id, synonym, synonym_type FROM term_synonyms s LEFT JOIN terms t ON t.id = s.term_id
    UNION ALL SELECT t.term_id, mesh_id, source_db FROM term_xrefs x LEFT JOIN terms t ON t.id = x.term_id
    UNION ALL SELECT c.term_id, p.term_id, relationship_type
              FROM term_edges LEFT JOIN terms c ON c.id = child_id LEFT JOIN terms p ON p.id = parent_id"""

_DUCKDB_REPLACEMENTS = {
    "GENERATED BY DEFAULT AS IDENTITY": "DEFAULT nextval('ids')",
    r",\s+UNIQUE \(iri\) DEFERRABLE| REFERENCES terms \(id\) ON DELETE CASCADE| ON COMMIT DROP": "",
    "CREATE TEMPORARY": "CREATE OR REPLACE TEMPORARY",
}


def _read_copy_rows(export_dir: Path, pattern: str) -> list[list[str | None]]:
    def parse_field(field: str) -> str | None:
        return None if field == r"\N" else field.encode().decode("unicode_escape")

    lines = (
        line
        for file in export_dir.glob(pattern)
        for line in file.read_text().splitlines()
    )
    return [list(map(parse_field, line.split("\t"))) for line in lines]


def apply(database: duckdb.DuckDBPyConnection, export_dir: Path) -> None:
    script = (export_dir / postgres.LOAD_SCRIPT_FILE).read_text()
    for pattern, replacement in _DUCKDB_REPLACEMENTS.items():
        script = re.sub(pattern, replacement, script)
    for statement in re.findall(r"^\\.*|^\w[^;]*;", script, re.MULTILINE):
        if copy_match := re.fullmatch(
            r"\\copy (\w+) FROM PROGRAM 'cat (\S+)'", statement
        ):
            for row in _read_copy_rows(export_dir, copy_match[2]):
                database.execute(
                    f"INSERT INTO {copy_match[1]} VALUES ({', '.join('?' * len(row))})",
                    row,
                )
        elif not statement.startswith("\\"):
            database.execute(statement)


def content(database: duckdb.DuckDBPyConnection) -> dict:
    return {
        table.name: bag(database.table(table.name).fetchall())
        for table in STORED_TABLES
    }


@pytest.fixture
def database():
    with duckdb.connect() as connection:
        # Start the sequence at an ID that the store has assigned to a different term.
        yield connection.execute("CREATE SEQUENCE ids START 2")


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory) -> tuple[Path, list]:
    """A directory with a load's ``export`` and the catalog ``before`` and ``after`` it, plus the load's changed rows."""
    root_dir = tmp_path_factory.mktemp("exports")
    data_dir = write_tables(root_dir / "data", STORED_ROWS | CRAWL_ROWS)
    changed_rows = (
        load_postgres_upsert(spark, data_dir, str(root_dir))
        .drop("content_hash")
        .collect()
    )
    for name, source in {"before": data_dir, "after": root_dir / "store"}.items():
        postgres.export(
            spark, TableReader(spark, source).pick(*STORED_TABLES), root_dir / name
        )
    return root_dir, changed_rows


def test_load_exports_inserted_and_updated_rows(exports):
    assert bag(exports[1]) == bag(
        [
            ("terms", "T:1", iri_of("T:1"), SPECIAL_CHARS_TEXT, None, "updated"),
            ("terms", "T:3", iri_of("T:3"), "label T:3", "", "inserted"),
            ("term_synonyms", "T:1", "new", None, None, "inserted"),
            ("term_edges", "T:3", "T:2", None, None, "inserted"),
            ("term_xrefs", "T:3", "Z3", None, None, "inserted"),
        ]
    )


@pytest.mark.parametrize(
    "order", [("export", "export", "after"), ("after", "after", "export")], ids="-".join
)
def test_full_and_incremental_scripts_are_equivalent_and_idempotent(
    exports, database, order
):
    def fetch_rows(sql: str):
        return bag(database.sql(sql).fetchall())

    root_dir = exports[0]
    apply(database, root_dir / "before")
    original_ids = fetch_rows("SELECT term_id, id FROM terms")
    apply(database, root_dir / order[0])
    assert (
        original_ids
        == fetch_rows("SELECT term_id, id FROM terms WHERE term_id <> 'T:3'")
        != bag([("T:1", 1), ("T:2", 2)])
    )
    assert fetch_rows(
        "SELECT term_id, label, description, created_at, updated_at FROM terms"
    ) == bag(
        [
            ("T:1", SPECIAL_CHARS_TEXT, None, STORED_AT, RUN_TIME),
            ("T:2", "label T:2", None, STORED_AT, STORED_AT),
            ("T:3", "label T:3", "", RUN_TIME, RUN_TIME),
        ]
    )
    assert fetch_rows(CHILD_ROWS_SQL) == bag(
        [
            ("T:1", "known", "exact"),
            ("T:1", "new", None),
            ("T:2", "Z1", None),
            ("T:3", "Z3", "MSH"),
            ("T:2", "T:1", "is_a"),
            ("T:3", "T:2", "is_a"),
        ]
    )
    assert fetch_rows("SELECT started_at, status FROM load_runs") == bag(
        [(at(0), "running"), (RUN_TIME, "success")]
    )
    merged_state = content(database)
    for name in order[1:]:
        apply(database, root_dir / name)
        assert content(database) == merged_state


def test_deletes_and_merges_replicate_idempotently(spark, tmp_path, database):
    tables = {
        TERMS: map(term, range(1, 6)),
        SYNONYMS: [
            (1, 2, SPECIAL_CHARS_TEXT, "exact"),
            (2, 4, "lost", None),
            (3, 5, "also lost", None),
        ],
        EDGES: [(1, 3, 2, "is_a"), (2, 3, 4, "is_a"), (3, 4, 99, "is_a")],
        XREFS: [(1, 1, "Z1", "MSH"), (2, 4, "Z1", "MSH")],
    }
    store = Store.create(
        spark,
        tmp_path / "store",
        {table: make_df(spark, table, tables[table]) for table in tables},
    )
    postgres.export(spark, store.current().catalog().by_table(), tmp_path / "whole")
    apply(database, tmp_path / "whole")
    retained_ids_sql = (
        "SELECT term_id, id FROM terms WHERE term_id IN ('T:1', 'T:3') ORDER BY 1"
    )
    original_ids = database.sql(retained_ids_sql).fetchall()

    duplicates.merge_terms(
        store.draft(),
        make_df(spark, "term_id string, kept_term_id string", [("T:2", "T:1")]),
    )
    maintenance.delete_terms(store.draft(), "id >= 4")
    draft = store.draft()
    upsert_rows = [term(3, iri=iri_of("T:4")), term(100, "T:5", created_at=at(0))]
    draft.upsert(TERMS, make_df(spark, TERMS, upsert_rows))
    draft.publish()
    options = [
        "--store",
        store.folder.path,
        "--since",
        "1",
        "--to",
        str(tmp_path / "since"),
    ]
    assert cli.main(["replicate", *options], environ={}, spark=spark) == 0
    for _ in range(2):
        apply(database, tmp_path / "since")
        assert database.sql(retained_ids_sql).fetchall() == original_ids
        assert bag(
            database.sql("SELECT term_id, iri, created_at FROM terms").fetchall()
        ) == bag(
            [
                ("T:1", iri_of("T:1"), STORED_AT),
                ("T:3", iri_of("T:4"), STORED_AT),
                ("T:5", iri_of("T:5"), at(0)),
            ]
        )
        assert bag(database.sql(CHILD_ROWS_SQL).fetchall()) == bag(
            [
                ("T:1", SPECIAL_CHARS_TEXT, "exact"),
                ("T:3", "T:1", "is_a"),
                ("T:1", "Z1", "MSH"),
            ]
        )


def test_open_run_is_closed_unless_another_run_shares_its_start_time_and_mode(
    spark, tmp_path, database
):
    duplicate_key_runs = [
        (2, at(5), None, "test", "running"),
        (3, at(5), at(6), "test", "failed"),
    ]
    for index, run in enumerate(
        [(1, at(0), None, "full", "running"), (1, at(0), at(9), "full", "success")]
    ):
        postgres.export(
            spark,
            {RUNS: make_df(spark, RUNS, [run, *duplicate_key_runs])},
            tmp_path / str(index),
        )
        apply(database, tmp_path / str(index))
        logged_runs = database.table(RUNS.name).fetchall()
        assert bag(row[1:5] for row in logged_runs) == bag(
            row[1:] for row in (run, *duplicate_key_runs)
        )
