"""Export a catalogue, or its changes, to PostgreSQL as ``COPY`` files and a psql script.

Executors write the files in parallel and never connect to the database, so a retried task cannot load a row
twice. Each script runs in one transaction. It creates missing tables, copies the files into temporary staging
tables and merges from there, so it is idempotent and can be applied to an already populated database.

Every script matches on public IDs and lets the database generate surrogate keys, so full and incremental
scripts can follow each other. No script alters the constraints of an existing table.
"""

from collections.abc import Collection, Iterable, Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from termlake.operators.skew import lookup
from termlake.schema import (
    CHILD_TABLES,
    COUNTER_COLUMNS,
    RUNS,
    STORED_TABLES,
    TERM_CONTENT_COLUMNS,
    TERMS,
    Table,
)
from termlake.sources.backup import back_up_tables
from termlake.sources.files import Folder
from termlake.sources.tables import COPY_SUFFIX, create_writer
from termlake.workspace import run_concurrently

LOAD_SCRIPT_FILE = "load.sql"

# Spark-to-PostgreSQL type mapping for the stored tables.
_POSTGRES_TYPES = {"bigint": "bigint", "string": "text", "timestamp_ntz": "timestamp"}

# Database defaults for columns omitted from an insert, in addition to each table's own defaults.
_COLUMN_DEFAULTS = {
    **dict.fromkeys(COUNTER_COLUMNS, "0"),
    "created_at": "now()",
    "updated_at": "now()",
}

_UPSERT_ASSIGNMENT = "{0} = excluded.{0}"


def _to_staging_table(table: Table) -> Table:
    """Return the table's staging schema, which has no surrogate key and references terms by public ID."""
    columns = {
        name: data_type
        for name, data_type in table.columns.items()
        if name not in table.key
    }
    outcome_column = {"outcome": "string"} if table is TERMS else {}
    return Table(
        table.name,
        columns | dict.fromkeys(table.term_refs, "string") | outcome_column,
        key=(),
    )


# The file schema for each stored table in an incremental export.
CHANGE_TABLES = {table: _to_staging_table(table) for table in STORED_TABLES}

# The schema of each deletion file. Terms are deleted last, since child rows are found by joining to them.
DELETION_TABLES = {
    table: Table(
        f"removed_{table.name}", dict.fromkeys(table.bucket_by, "string"), key=()
    )
    for table in (*CHILD_TABLES, TERMS)
}


def _format_columns(names: Iterable[str], pattern: str = "{0}") -> str:
    return ", ".join(map(pattern.format, names))


def create_statement(table: Table) -> str:
    """Build a ``CREATE TABLE IF NOT EXISTS`` statement with the table's keys, defaults and column constraints."""

    def build_column_definition(name: str) -> Iterator[str]:
        yield name
        yield (
            f"varchar({table.max_chars[name]})"
            if name in table.max_chars
            else _POSTGRES_TYPES[table.columns[name]]
        )
        if name in table.key:
            yield "GENERATED BY DEFAULT AS IDENTITY PRIMARY KEY"
        elif name in table.required:
            yield "NOT NULL"
        if name in table.term_refs:
            yield f"REFERENCES {TERMS.name} (id) ON DELETE CASCADE"
        if table.defaults.get(name):
            yield f"DEFAULT '{table.defaults[name]}'"
        if name in _COLUMN_DEFAULTS:
            yield f"DEFAULT {_COLUMN_DEFAULTS[name]}"
        if name in table.allowed:
            yield f"CHECK ({name} IN ({_format_columns(table.allowed[name], "'{0}'")}))"

    # A merge may move an IRI from one term to another, so that constraint is checked at the end of the statement.
    unique_constraints = (
        f"UNIQUE ({_format_columns(key)}){' DEFERRABLE' * (key == ('iri',))}"
        for key in table.unique
        if key != table.key
    )
    body = ",\n    ".join(
        [
            *(" ".join(build_column_definition(name)) for name in table.columns),
            *unique_constraints,
        ]
    )
    return f"CREATE TABLE IF NOT EXISTS {table.name} (\n    {body}\n);"


def _staging_sql(staging_table: Table) -> Iterator[str]:
    columns = ", ".join(
        f"{name} {_POSTGRES_TYPES[data_type]}"
        for name, data_type in staging_table.columns.items()
    )
    yield f"CREATE TEMPORARY TABLE staged_{staging_table.name} ({columns}) ON COMMIT DROP;"
    yield rf"\copy staged_{staging_table.name} FROM PROGRAM 'cat {staging_table.name}.{COPY_SUFFIX}/part-*'"
    yield f"ANALYZE staged_{staging_table.name};"


def _build_script(
    staging_tables: Mapping[Table, Table], whole: bool, with_removals: bool = False
) -> str:
    lines = [
        r"\set ON_ERROR_STOP on",
        r"\encoding UTF8",
        "BEGIN;",
        *map(create_statement, staging_tables),
    ]
    lines += [
        statement
        for staging_table in staging_tables.values()
        for statement in _staging_sql(staging_table)
    ]
    if with_removals:
        lines += [
            line
            for table, staging_table in DELETION_TABLES.items()
            for line in (*_staging_sql(staging_table), *_delete_sql(table))
        ]
    for table in staging_tables:
        lines += (
            _merge_terms_sql()
            if table is TERMS
            else (
                _merge_runs_sql()
                if table is RUNS
                else _merge_children_sql(table, whole)
            )
        )
        for column in table.term_refs:
            if all(key[0] != column for key in table.unique):
                lines.append(
                    f"CREATE INDEX IF NOT EXISTS {table.name}_{column}_idx ON {table.name} ({column});"
                )
    return "\n".join([*lines, "COMMIT;", ""])


def _delete_sql(table: Table) -> Iterator[str]:
    yield f"DELETE FROM {table.name} d USING staged_{DELETION_TABLES[table].name} s"
    for name in table.term_refs:
        yield f"JOIN {TERMS.name} by_{name} ON by_{name}.term_id = s.{name}"
    predicates = (
        f"d.{key} = by_{key}.id" if key in table.term_refs else f"d.{key} = s.{key}"
        for key in table.bucket_by
    )
    yield f"WHERE {' AND '.join(predicates)};"


def _merge_terms_sql() -> Iterator[str]:
    columns = _format_columns(name for name in TERMS.columns if name not in TERMS.key)
    yield f"INSERT INTO {TERMS.name} ({columns})\nSELECT {columns} FROM staged_{TERMS.name}"
    yield f"ON CONFLICT (term_id) DO UPDATE SET {_format_columns([*TERM_CONTENT_COLUMNS, 'updated_at'], _UPSERT_ASSIGNMENT)};"


def _merge_children_sql(table: Table, whole: bool) -> Iterator[str]:
    """Yield a child table's merge SQL. A full (``whole``) load resolves terms by their exported IDs and upserts."""
    columns = CHANGE_TABLES[table].columns
    values = (
        f"by_{name}.id" if name in table.term_refs else f"s.{name}" for name in columns
    )
    yield f"INSERT INTO {table.name} ({_format_columns(columns)})\nSELECT {_format_columns(values)} FROM staged_{table.name} s"
    for name in table.term_refs:
        if whole:
            yield f"JOIN staged_{TERMS.name} of_{name} ON of_{name}.id = s.{name}"
        public_id = f"of_{name}.term_id" if whole else f"s.{name}"
        yield f"JOIN {TERMS.name} by_{name} ON by_{name}.term_id = {public_id}"
    upsert_clause = f"({_format_columns(table.bucket_by)}) DO UPDATE SET {_format_columns(table.defaults, _UPSERT_ASSIGNMENT)}"
    yield f"ON CONFLICT {upsert_clause if whole else 'DO NOTHING'};"


def _merge_runs_sql() -> Iterator[str]:
    """Yield the SQL to merge runs, matching on start time and mode because the database generates its own run IDs.

    A run still marked 'running' in the database is updated with its result, unless several exported runs match it.
    """
    columns = CHANGE_TABLES[RUNS].columns
    match_condition = (
        "{0}.started_at = s.started_at AND {0}.execution_mode = s.execution_mode"
    )
    yield f"UPDATE {RUNS.name} r SET {_format_columns(columns, '{0} = s.{0}')}\nFROM staged_{RUNS.name} s"
    yield f"WHERE r.status = 'running' AND {match_condition.format('r')}"
    yield f"    AND (SELECT count(*) FROM staged_{RUNS.name} o WHERE {match_condition.format('o')}) = 1;"
    yield f"INSERT INTO {RUNS.name} ({_format_columns(columns)})\nSELECT {_format_columns(columns)} FROM staged_{RUNS.name} s"
    yield f"WHERE NOT EXISTS (SELECT 1 FROM {RUNS.name} r WHERE {match_condition.format('r')})\nORDER BY started_at;"


def build_load_script(tables: Collection[Table]) -> str:
    """Build the full-load script. Rows that exist only in the database are kept, and orphaned rows are skipped."""
    if TERMS not in tables and any(table.term_refs for table in tables):
        raise ValueError(
            "synonyms, edges and cross-references can be exported only together with their terms"
        )
    return _build_script(
        {table: table for table in STORED_TABLES if table in tables}, whole=True
    )


def build_changes_script(with_removals: bool = False) -> str:
    """Build the script for ``CHANGE_TABLES``. Any deletions run first, so a new term can reuse a deleted term's IRI."""
    return _build_script(CHANGE_TABLES, whole=False, with_removals=with_removals)


def with_public_ids(table: Table, df: DataFrame, terms_df: DataFrame) -> DataFrame:
    """Replace term foreign keys with public IDs, dropping rows that reference a term missing from ``terms_df``."""
    for column in table.term_refs:
        joined_df = lookup(
            df, terms_df.selectExpr(f"id AS {column}", "term_id AS public_id"), column
        )
        df = joined_df.drop(column).withColumnRenamed("public_id", column)
    return df


def write_copy_files(folder: Folder, staging_table: Table, df: DataFrame) -> None:
    create_writer(
        df.select(*staging_table.columns),
        folder / f"{staging_table.name}.{COPY_SUFFIX}",
    ).save()


def export(spark: SparkSession, tables: Mapping[Table, DataFrame], path: str) -> None:
    """Export full tables to a new directory, with a load script to run from there. It also serves as a backup."""
    script = build_load_script(tables)
    back_up_tables(spark, tables, path, COPY_SUFFIX)
    Folder(spark, path).create_text(LOAD_SCRIPT_FILE, script)


def export_changes(
    changes: Mapping[Table, DataFrame], terms_df: DataFrame, path: str
) -> None:
    """Export the rows a load wrote, with a load script. ``terms_df`` is the full terms table that the load published."""
    folder = Folder(terms_df.sparkSession, path)

    def write_changes(table: Table, staging_table: Table) -> None:
        write_copy_files(
            folder, staging_table, with_public_ids(table, changes[table], terms_df)
        )

    run_concurrently(
        folder.spark,
        *(
            partial(write_changes, table, staging_table)
            for table, staging_table in CHANGE_TABLES.items()
        ),
    )
    folder.create_text(LOAD_SCRIPT_FILE, build_changes_script())
