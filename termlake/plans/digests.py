"""Incrementally maintain a catalogue's digests between comparisons.

Computing the digests shuffles every row of a catalogue, which costs far more than comparing them. They are cached
in a separate store and recomputed only for the terms that a change may have affected.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from termlake.functions.reshape import union_by_name
from termlake.operators.comparison import FIELDS, term_digests
from termlake.operators.skew import lookup
from termlake.plans.following import follow, old_and_new
from termlake.schema import CATALOG_TABLES, CHILD_TABLES, EDGES, TERMS, Catalog, Table
from termlake.sources.store import Draft, Snapshot, Store
from termlake.workspace import MaterializedResult, run_concurrently, save_scratch

DIGESTS = Table(
    "term_digests",
    {"term_id": "string", **dict.fromkeys((*FIELDS, "digest", "position"), "bigint")},
    key=("term_id",),
    sort_by=("term_id",),
    bucket_by=("term_id",),
)


def _read_rows_by_ids(
    snapshot: Snapshot, table: Table, column: str, ids: MaterializedResult
) -> DataFrame:
    """Read the rows of a table whose ``column`` value is in ``ids``."""
    return lookup(
        snapshot.read_matching(table, column, ids, "id"),
        ids.rows.toDF(column),
        column,
        "left_semi",
    )


def _affected(
    after: Snapshot, changes: dict[Table, MaterializedResult]
) -> MaterializedResult:
    """Return the ``id`` of each term with a changed row, or with an existing edge to an inserted or deleted parent."""
    changed_terms = (
        changes[TERMS]
        .rows.selectExpr(
            "explode(array(old.id, new.id)) id", "old.id <=> new.id stayed"
        )
        .dropna()
    )
    added_or_removed_ids = save_scratch(changed_terms.filter("NOT stayed").select("id"))
    child_ids = _read_rows_by_ids(
        after, EDGES, "parent_id", added_or_removed_ids
    ).select("child_id")
    owner_ids = (changes[table].rows.select(table.owner) for table in CHILD_TABLES)
    return save_scratch(
        union_by_name(
            ids.toDF("id")
            for ids in (changed_terms.select("id"), child_ids, *owner_ids)
        ).distinct()
    )


def _update_digests(draft: Draft, before: Snapshot | None, after: Snapshot) -> None:
    if before is None:
        draft.replace(DIGESTS, term_digests(after.catalog()), after.size(TERMS))
        return

    def run_per_table(
        step: Callable[[Table], MaterializedResult],
    ) -> dict[Table, MaterializedResult]:
        return dict(
            zip(
                CATALOG_TABLES,
                run_concurrently(
                    draft.spark, *(partial(step, table) for table in CATALOG_TABLES)
                ),
            )
        )

    changes = run_per_table(partial(old_and_new, before, after))
    affected_ids = _affected(after, changes)
    if not affected_ids.count:
        return
    affected_rows = run_per_table(
        lambda table: save_scratch(
            _read_rows_by_ids(after, table, table.owner, affected_ids)
        )
    )
    parents = after.read_matching(TERMS, "id", affected_rows[EDGES], "parent_id")
    draft.delete(
        DIGESTS,
        save_scratch(changes[TERMS].rows.filter("new IS NULL").select("term_id")),
    )
    draft.upsert(
        DIGESTS,
        term_digests(
            Catalog(*(result.rows for result in affected_rows.values())), parents
        ),
        affected_ids.count,
    )


def refresh_digests(digest_store: Store, source: Store) -> MaterializedResult:
    """Refresh ``digest_store`` to the latest ``source`` version and return its digests for ``compare_digests``."""
    digests = follow(digest_store, source, "digests_of", _update_digests).read(DIGESTS)
    return MaterializedResult(digests, digests.count(), {})
