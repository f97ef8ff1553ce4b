"""Insert incoming records into the catalogue's SQL tables as a regular SQL client, and audit column defaults."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.functions.reshape import union_by_name
from termlake.operators.changes import get_latest_records
from termlake.operators.cleaning import clean, parent_rows, xref_rows
from termlake.operators.merge import resolve_edges, resolve_terms, assign_ids
from termlake.operators.runs import apply_events
from termlake.schema import (
    CATALOG_TABLES,
    EDGES,
    RUNS,
    STORED_TABLES,
    TERMS,
    XREFS,
    Table,
)
from termlake.sources.sql_tables import NOW_SQL, SqlTables, column_defaults


def _get_max_ids(stored: Mapping[Table, DataFrame]) -> dict[str, int]:
    """Return the maximum id by table name, including orphaned foreign keys so that a new term never reuses one."""
    used_ids_df = union_by_name(
        stored[table]
        .select(F.lit(table.name if column == "id" else TERMS.name), column)
        .toDF("owner", "n")
        for table in CATALOG_TABLES
        for column in ("id", *table.term_refs)
    )
    return dict(used_ids_df.groupBy("owner").max("n").collect())


def build_inserts_without_defaults(
    stored: Mapping[Table, DataFrame], records: DataFrame, events: DataFrame
) -> dict[Table, DataFrame]:
    """Return the new terms, edges, cross-references and opened runs to insert, omitting columns that have defaults.

    References resolve against the stored tables only, so edges and cross-references of new terms are not yet included.
    """
    terms_df = stored[TERMS]
    cleaned_df = clean(records)
    max_ids = _get_max_ids(stored)

    def build_new_rows(table: Table, incoming_df: DataFrame) -> DataFrame:
        new_df = incoming_df.join(stored[table], list(table.bucket_by), "left_anti")
        return assign_ids(new_df, table.bucket_by, max_ids.get(table.name) or 0)

    opened_runs_df = apply_events(stored[RUNS].limit(0), events.filter("kind = 'open'"))
    return {
        TERMS: build_new_rows(TERMS, get_latest_records(records)),
        EDGES: build_new_rows(
            EDGES,
            resolve_edges(parent_rows(cleaned_df).distinct(), terms_df).distinct(),
        ),
        XREFS: build_new_rows(
            XREFS, resolve_terms(xref_rows(cleaned_df).distinct(), terms_df)
        ),
        RUNS: opened_runs_df.join(stored[RUNS], "execution_id", "left_anti").select(
            *RUNS.required
        ),
    }


def audit_defaults(tables: SqlTables, start: datetime, end: datetime) -> DataFrame:
    """Count total rows, nulls and default values for each column that has a default.

    For columns that default to the insert timestamp, any value between ``start`` and ``end`` counts as the default.
    """

    def build_audit_sql(table: Table) -> str:
        time_range_sql = f"BETWEEN TIMESTAMP_NTZ '{start}' AND TIMESTAMP_NTZ '{end}'"
        count_exprs = (
            f"""('{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
                 count_if({name} {time_range_sql if value == NOW_SQL else f"= {value}"}) AS default_count)"""
            for name, value in column_defaults(table).items()
        )
        counts_sql = f"SELECT array({', '.join(count_exprs)}) AS counts FROM {tables.name_of(table)}"
        return (
            f"SELECT '{table.name}' AS table_name, inline(counts) FROM ({counts_sql})"
        )

    return tables.spark.sql(
        " UNION ALL ".join(map(build_audit_sql, filter(column_defaults, STORED_TABLES)))
    )
