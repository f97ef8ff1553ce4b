"""Portable text backups: a directory of JSON Lines or COPY files per table, plus a manifest that describes them."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from termlake.schema import STORED_TABLES, Table
from termlake.sources.files import Folder
from termlake.sources.store import Snapshot, Store
from termlake.sources.tables import TableReader, read_files, create_writer
from termlake.workspace import run_concurrently

MANIFEST_FILE = "manifest.json"


class RestoreError(RuntimeError):
    """Raised when a restored table differs from the one that was backed up."""


def _checksum_expr(columns: list[str]) -> str:
    """Build an aggregate expression that checksums every value of every row, regardless of row order."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = ", ".join(f"{name}, {name} IS NULL" for name in columns)
    return f"concat_ws(':', count(*), sum(CAST(xxhash64({hash_inputs}) AS DECIMAL(28)))) AS fingerprint"


def back_up_tables(
    spark: SparkSession,
    tables: Mapping[Table, DataFrame],
    path: str,
    suffix: str = "jsonl",
) -> None:
    """Write tables to a new directory. The manifest is written last and marks the backup as complete."""
    folder = Folder(spark, path)

    def write_table(table: Table) -> dict:
        observation = Observation()
        df = tables[table].select(*table.columns)
        observed_df = df.observe(observation, F.expr(_checksum_expr(df.columns)))
        create_writer(observed_df, folder / f"{table.name}.{suffix}").save()
        return {"table": table.name, "schema": table.ddl, **observation.get}

    folder.create_json(
        MANIFEST_FILE,
        run_concurrently(spark, *(partial(write_table, table) for table in tables)),
    )


def restore(store: Store, path: str) -> Snapshot:
    """Restore a backup into an empty store. Nothing is published unless every table matches its manifest checksum."""
    reader = TableReader(store.spark, path)
    tables_by_name = {table.name: table for table in STORED_TABLES}
    draft = store.first_draft()

    def restore_table(entry: dict) -> None:
        table = tables_by_name[entry["table"]]
        restored_df = draft.replace(
            table, read_files(store.spark, reader.path_of(table), entry["schema"])
        ).rows
        if (
            restored_df.selectExpr(_checksum_expr(restored_df.columns))
            .first()
            .fingerprint
            != entry["fingerprint"]
        ):
            raise RestoreError(
                f"{table.name} from {path} differs from the table that was backed up"
            )

    run_concurrently(
        store.spark,
        *(
            partial(restore_table, entry)
            for entry in reader.folder.read_json(MANIFEST_FILE)
        ),
    )
    return draft.publish()
