"""Replicate all changes to a store since a given version to PostgreSQL, including deletes."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from termlake.plans.following import old_and_new
from termlake.schema import CATALOG_TABLES, RUNS, TERMS, Table
from termlake.sources import postgres
from termlake.sources.files import Folder
from termlake.sources.store import Snapshot
from termlake.workspace import MaterializedResult, run_concurrently, scratch_scope


def _with_public_ids(
    snapshot: Snapshot, table: Table, changed: MaterializedResult
) -> DataFrame:
    if not table.term_refs:
        return changed.rows
    return postgres.with_public_ids(
        table,
        changed.rows,
        snapshot.read_matching(TERMS, "id", changed, *table.term_refs),
    )


def export_changes(before: Snapshot, after: Snapshot, path: str) -> None:
    """Export the changes between two snapshots to a new folder, as COPY files and a script that applies them.

    Only net changes are exported, so a row inserted and then deleted between the snapshots is omitted. Terms are
    updated in place, whereas modified child rows are deleted and reinserted. Orphan rows have no public id and are
    excluded. The script is idempotent, but successive exports must be applied in order.
    """
    folder = Folder(after.spark, path)

    def export_table(table: Table) -> None:
        changes = old_and_new(before, after, table)
        is_update = "old.id <=> new.id" if table is TERMS else "false"
        deletes_df = changes.rows.filter(f"old IS NOT NULL AND NOT {is_update}").select(
            "old.*"
        )
        outcome_expr = f"if({is_update}, 'updated', 'inserted') AS outcome"
        upserts_df = changes.rows.filter("new IS NOT NULL").selectExpr(
            "new.*", outcome_expr
        )
        for schemas, snapshot, df in (
            (postgres.DELETION_TABLES, before, deletes_df),
            (postgres.CHANGE_TABLES, after, upserts_df),
        ):
            postgres.write_copy_files(
                folder,
                schemas[table],
                _with_public_ids(snapshot, table, replace(changes, rows=df)),
            )

    def export_runs() -> None:
        postgres.write_copy_files(
            folder,
            postgres.CHANGE_TABLES[RUNS],
            after.read(RUNS).subtract(before.read(RUNS)),
        )

    with scratch_scope():
        run_concurrently(
            after.spark,
            export_runs,
            *(partial(export_table, table) for table in CATALOG_TABLES),
        )
    folder.create_text(
        postgres.LOAD_SCRIPT_FILE, postgres.build_changes_script(with_removals=True)
    )
