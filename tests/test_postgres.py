"""Tests for reading and writing PostgreSQL COPY files. The malformed lines are synthetic."""

import re
from datetime import datetime
from itertools import product

import pytest
from pyspark.errors import PySparkException

from termlake.schema import EDGES, RUNS, STORED_TABLES, SYNONYMS, TERMS
from termlake.sources import copy_text, postgres
from termlake.sources.backup import restore
from termlake.sources.store import Store
from termlake.sources.tables import TableReader
from tests.awkward import EdgeCaseDataGenerator
from tests.building import make_df, write_tables
from tests.comparing import bag


def test_special_characters_round_trip_with_one_line_per_row(spark):
    texts = [
        None,
        *(
            "".join(chars)
            for length in range(5)
            for chars in product("\\nN.\n\t\r\b𝔸", repeat=length)
        ),
    ]
    df = make_df(spark, "n int, text string", enumerate(texts))
    lines_df = copy_text.to_copy_lines(df)
    assert all(
        line.count("\t") == 1 and len(line.splitlines()) == 1
        for (line,) in lines_df.collect()
    )
    assert bag(copy_text.from_copy_lines(lines_df, "n int, text string")) == bag(
        enumerate(texts)
    )


def test_reads_copy_file_as_table(spark, tmp_path):
    # The first timestamp does not exist in the session time zone.
    fields = [
        "7",
        "T:7",
        r"a\\n",
        r"two\nlines\f\v",
        "",
        r"\N",
        "2024-10-06 02:15:00.5",
        "2024-10-07 00:00:00",
    ]
    (tmp_path / "terms.copy").write_text("\t".join(fields) + "\n")
    timestamps = datetime(2024, 10, 6, 2, 15, 0, 500_000), datetime(2024, 10, 7)
    assert bag(TableReader(spark, tmp_path).read(TERMS)) == bag(
        [(7, "T:7", "a\\n", "two\nlines\f\v", "", None, *timestamps)]
    )


@pytest.mark.parametrize(
    "line", ["1\t2\tname", "1\t2\tname\texact\textra", "one\t2\tname\texact"]
)
def test_read_fails_on_malformed_line(spark, tmp_path, line):
    (tmp_path / "term_synonyms.copy").write_text(line + "\n")
    with pytest.raises(PySparkException):
        TableReader(spark, tmp_path).read(SYNONYMS).collect()


def test_export_round_trips_and_load_script_covers_all_rows(spark, tmp_path):
    original = TableReader(
        spark, write_tables(tmp_path / "data", EdgeCaseDataGenerator(seed=4).tables())
    )
    export_dir = tmp_path / "export"
    postgres.export(spark, original.pick(*STORED_TABLES), export_dir)
    restored = restore(Store(spark, tmp_path / "restored"), export_dir)
    globs_by_table = dict(
        re.findall(
            r"\\copy staged_(\w+) FROM PROGRAM 'cat (\S+)'",
            (export_dir / postgres.LOAD_SCRIPT_FILE).read_text(),
        )
    )
    for table in STORED_TABLES:
        expected_rows = bag(original.read(table))
        assert bag(restored.read(table)) == expected_rows
        assert (
            sum(
                file.read_bytes().count(b"\n")
                for file in export_dir.glob(globs_by_table[table.name])
            )
            == expected_rows.total()
        )


def assert_in_order(script: str, *fragments: str) -> None:
    assert sorted(fragments, key=script.index) == list(fragments)


def test_load_script_declares_constraints_and_orders_tables_by_dependency():
    assert_in_order(
        postgres.build_load_script([EDGES, TERMS, RUNS]),
        "BEGIN;",
        "terms (\n    id bigint GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY,",
        "term_id varchar(50) NOT NULL,",
        "updated_at timestamp NOT NULL DEFAULT now(),",
        "parent_id bigint NOT NULL REFERENCES terms (id) ON DELETE CASCADE,",
        "relationship_type varchar(50) DEFAULT 'is_a'",
        "UNIQUE (child_id, parent_id)",
        "status varchar(20) NOT NULL CHECK (status IN ('running', 'success', 'failed')),",
        "terms_skipped bigint DEFAULT 0,",
        r"\copy staged_terms FROM",
        "FROM staged_terms\nON CONFLICT (term_id) DO UPDATE SET iri = excluded.iri,",
        "JOIN terms by_parent_id ON by_parent_id.term_id = of_parent_id.term_id",
        "ON term_edges (parent_id);",
        "COMMIT;",
    )


@pytest.mark.parametrize(
    "script",
    [postgres.build_load_script(STORED_TABLES), postgres.build_changes_script()],
    ids=["all", "new"],
)
def test_script_statements_are_idempotent(script):
    assert not re.search(
        r"CREATE (TABLE|INDEX) (?!IF NOT EXISTS)|\\copy (?!staged_)", script
    )
    assert all(
        re.search("ON CONFLICT|WHERE NOT EXISTS", insert)
        for insert in re.findall("INSERT[^;]*", script)
    )
    assert "ALTER TABLE" not in script


def test_load_script_rejects_child_tables_without_terms_table():
    with pytest.raises(ValueError):
        postgres.build_load_script([EDGES, RUNS])


def test_changes_script_upserts_on_natural_keys_and_preserves_id_and_created_at():
    script = postgres.build_changes_script()
    assert_in_order(
        script,
        "source_db varchar(20) DEFAULT 'MSH'",
        "staged_term_edges (child_id text, parent_id text, relationship_type text)",
        "ON CONFLICT (term_id) DO UPDATE SET iri = excluded.iri,",
        "updated_at = excluded.updated_at;",
        "SELECT by_child_id.id, by_parent_id.id, s.relationship_type FROM staged_term_edges s",
        "JOIN terms by_parent_id ON by_parent_id.term_id = s.parent_id\nON CONFLICT DO NOTHING;",
        "INSERT INTO load_runs (started_at,",
    )
    assert not re.search(r"excluded\.(id|created_at)", script)
