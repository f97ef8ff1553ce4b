"""Maintenance jobs that delete catalog rows, which loads never do, and reports of changes between store versions.

Each job deletes from a draft and publishes it. Only buckets with deleted rows are written, and earlier versions of
the store stay readable.
"""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlake.functions.reshape import union_by_name
from termlake.operators.changes import diff_catalogs, find_stale_rows
from termlake.operators.integrity import find_orphans
from termlake.operators.narrowing import sieve
from termlake.operators.skew import lookup
from termlake.schema import (
    CATALOG_TABLES,
    CHILD_TABLES,
    EDGES,
    SYNONYMS,
    TERM_CONTENT_COLUMNS,
    TERMS,
    XREFS,
    Table,
)
from termlake.sources.store import Draft, Snapshot
from termlake.workspace import (
    MaterializedResult,
    run_concurrently,
    materialize,
    save_scratch,
)


def find_dependent_rows(
    snapshot: Snapshot, table: Table, terms_to_delete: MaterializedResult
) -> DataFrame:
    """Return the child rows that reference ``terms_to_delete``, with the referenced term's public id as ``caused_by``.

    An edge between two such terms is returned once, attributed to the child term.
    """
    term_ids = terms_to_delete.rows.select("id", "term_id")
    dependent_dfs = []
    for index, column in enumerate(table.term_refs):
        rows = lookup(
            snapshot.read_matching(table, column, terms_to_delete, "id"),
            term_ids.toDF(column, "caused_by"),
            column,
        )
        for previous_column in table.term_refs[:index]:
            rows = lookup(
                rows,
                term_ids.select(F.col("id").alias(previous_column)),
                previous_column,
                "left_anti",
            )
        dependent_dfs.append(rows)
    return union_by_name(dependent_dfs)


def delete_rows(
    draft: Draft, rows_to_delete: Mapping[Table, DataFrame], *extra_columns: str
) -> DataFrame:
    """Delete rows from several tables concurrently. Return their ``table_name``, ``id`` and ``extra_columns``."""

    def delete_from_table(table: Table) -> DataFrame:
        deleted = save_scratch(
            rows_to_delete[table].select("id", *table.bucket_by, *extra_columns)
        )
        draft.delete(table, deleted)
        return deleted.rows.select(
            F.lit(table.name).alias("table_name"), "id", *extra_columns
        )

    return union_by_name(
        run_concurrently(
            draft.spark,
            *(partial(delete_from_table, table) for table in rows_to_delete),
        )
    )


def delete_terms(draft: Draft, condition: Column | str) -> DataFrame:
    """Delete the terms matching a condition, cascading to all rows that reference them. Return the deleted rows."""
    terms_to_delete = save_scratch(
        draft.read(TERMS)
        .filter(condition)
        .selectExpr("id", "term_id", "term_id AS caused_by")
    )
    dependent_rows = {
        table: find_dependent_rows(draft, table, terms_to_delete)
        for table in CHILD_TABLES
    }
    deleted_df = delete_rows(
        draft, {TERMS: terms_to_delete.rows, **dependent_rows}, "caused_by"
    )
    if orphan_count := union_by_name(
        find_dependent_rows(draft, table, terms_to_delete).select("id")
        for table in CHILD_TABLES
    ).count():
        raise RuntimeError(
            f"{orphan_count} rows still point to deleted terms; nothing was published"
        )
    draft.publish()
    terms_to_delete.discard()
    return deleted_df


def prune_stale_children(draft: Draft, records: DataFrame) -> DataFrame:
    """Delete the child rows that are no longer in their term's latest record. Return the deleted rows."""
    table_filters = {table: f"table_name = '{table.name}'" for table in CHILD_TABLES}
    count_exprs = {
        table.name: f"count_if({predicate})"
        for table, predicate in table_filters.items()
    }
    stale = save_scratch(find_stale_rows(records, draft.catalog()), **count_exprs)

    def delete_from_table(table: Table) -> None:
        draft.delete(
            table,
            replace(
                stale,
                rows=stale.rows.filter(table_filters[table]),
                count=stale.figures[table.name],
            ),
        )

    run_concurrently(
        draft.spark, *(partial(delete_from_table, table) for table in CHILD_TABLES)
    )
    draft.publish()
    return stale.rows


def purge_orphans(draft: Draft) -> DataFrame:
    """Delete the child rows that reference a missing term. Return the deleted rows."""
    terms = draft.read(TERMS)
    deleted_df = delete_rows(
        draft,
        {
            table: find_orphans(table, draft.read(table), terms)
            for table in CHILD_TABLES
        },
    )
    draft.publish()
    return deleted_df


def build_release_notes(before: Snapshot, after: Snapshot) -> DataFrame:
    """Compare two versions of a store using ``diff_catalogs``. Unmodified terms are not shuffled."""
    return diff_catalogs(
        before.catalog(),
        after.catalog(),
        materialize(after.terms_touched_since(before)),
    )


# Per-table expressions for comparing rows: the item text, the parent id, and a hash of any other content.
_DIFF_EXPRS = {
    TERMS: (
        "iri",
        "bigint(NULL)",
        f"unhex(sha2(to_json(struct({', '.join(TERM_CONTENT_COLUMNS)})), 256))",
    ),
    SYNONYMS: ("synonym", "bigint(NULL)", "binary(NULL)"),
    EDGES: ("string(NULL)", "parent_id", "binary(NULL)"),
    XREFS: ("mesh_id", "bigint(NULL)", "binary(NULL)"),
}


def diff_snapshots(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return the row-level diff of two store versions as ``table_name``, ``term_id``, ``item`` and ``action``.

    The item is the term's IRI, the synonym, the parent's public id or the MeSH id. The action is 'inserted',
    'updated' or 'deleted'. Orphans have no public id and are excluded.
    """
    modified_ids = save_scratch(after.terms_touched_since(before))

    def read_comparable_rows(snapshot: Snapshot, table: Table) -> DataFrame:
        # The prefilter's few false positives are identical in both snapshots, so they drop out of the diff.
        rows = sieve(
            snapshot.read(table),
            modified_ids.rows.toDF(table.owner),
            modified_ids.count,
        )
        item, parent, content = _DIFF_EXPRS[table]
        return rows.selectExpr(
            f"'{table.name}' AS table_name",
            "id",
            f"({table.owner} AS owner, {item} AS item, {parent} AS parent, {content} AS content) AS statement",
        )

    old_df, new_df = (
        union_by_name(read_comparable_rows(snapshot, table) for table in CATALOG_TABLES)
        for snapshot in (before, after)
    )
    action_expr = "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'updated' END"
    changes = save_scratch(
        old_df.withColumnRenamed("statement", "old")
        .join(
            new_df.withColumnRenamed("statement", "new"), ["table_name", "id"], "full"
        )
        .filter("NOT old <=> new")
        .selectExpr(
            "table_name",
            f"{action_expr} AS action",
            "inline(array(coalesce(new, old)))",
        )
    )
    modified_ids.discard()
    terms = union_by_name(
        snapshot.read_matching(TERMS, "id", changes, "owner", "parent")
        for snapshot in (before, after)
    )
    term_ids = terms.select("id", "term_id").distinct()
    resolved_df = lookup(changes.rows, term_ids.toDF("owner", "term_id"), "owner")
    # Default a null parent to the row's own term, so the join drops only edges whose parent is missing.
    resolved_df = resolved_df.withColumn("parent", F.coalesce("parent", "owner"))
    return lookup(
        resolved_df, term_ids.toDF("parent", "parent_term_id"), "parent"
    ).selectExpr(
        "table_name",
        "term_id",
        f"if(table_name = '{EDGES.name}', parent_term_id, item) AS item",
        "action",
    )
