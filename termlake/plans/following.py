"""Incrementally refresh tables derived from a store, at a cost proportional to what has changed.

Two versions of a store share most of their files. Keys from the remaining files are looked up in the buckets of both
versions, giving the net effect of all loads, deletions and merges in between. No other rows are shuffled.
"""

from collections.abc import Callable

from pyspark.sql import functions as F

from termlake.schema import Table
from termlake.sources.store import Draft, Snapshot, Store
from termlake.workspace import ScratchStorage, save_scratch, scratch_scope

UpdateCallback = Callable[[Draft, Snapshot | None, Snapshot], None]


def old_and_new(before: Snapshot, after: Snapshot, table: Table) -> ScratchStorage:
    """Diff two snapshots, returning each changed ``bucket_by`` key with its ``old`` and ``new`` row (null if absent)."""
    key_columns = list(table.bucket_by)
    candidate_keys = save_scratch(
        after.rows_touched_since(before, table).select(*key_columns).distinct()
    )
    old_rows, new_rows = (
        snapshot.look_up(
            table, candidate_keys.rows, candidate_keys.count, *table.columns
        ).withColumnRenamed("stored", name)
        for name, snapshot in (("old", before), ("new", after))
    )
    diff = save_scratch(old_rows.join(new_rows, key_columns).filter("NOT old <=> new"))
    candidate_keys.discard()
    return diff


def get_row_changes(before: Snapshot, after: Snapshot, table: Table) -> ScratchStorage:
    """Return one row per changed ``id``: new values if inserted or updated, old values if deleted (``is_removed``)."""
    diff = old_and_new(before, after, table)
    row_versions = diff.rows.selectExpr(
        "stack(2, old, true, new, false) AS (side, is_old)"
    ).filter("side IS NOT NULL")
    latest = row_versions.groupBy("side.id").agg(
        F.min_by("side", "is_old").alias("last"), F.min("is_old").alias("is_removed")
    )
    changes = save_scratch(latest.select("last.*", "is_removed"))
    diff.discard()
    return changes


def follow(
    target: Store, source: Store, checkpoint_key: str, update: UpdateCallback
) -> Snapshot:
    """Call ``update`` to bring a draft of ``target`` from its last synced ``source`` version, if any, to the latest.

    The source version is recorded under ``checkpoint_key`` and published together with the tables. An interrupted
    refresh can therefore be rerun, and a refresh with no newer source version is a no-op.
    """
    if target.folder.path == source.folder.path:
        raise ValueError("derived tables need a store of their own")
    target_snapshot = target.current()
    source_snapshot = source.current()
    if not source_snapshot.version:
        raise FileNotFoundError(f"{source.folder.path} holds no store")
    synced_version = target_snapshot.notes.get(checkpoint_key, {}).get(
        source.folder.path
    )
    if synced_version == source_snapshot.version:
        return target_snapshot
    draft = Draft(target_snapshot)
    with scratch_scope():
        update(
            draft,
            source.at(synced_version) if synced_version else None,
            source_snapshot,
        )
    draft.notes[checkpoint_key] = {source.folder.path: source_snapshot.version}
    return draft.publish()
