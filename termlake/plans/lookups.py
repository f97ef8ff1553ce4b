"""A copy of the catalog clustered on several columns, and the lookups that query it.

There is no index to build or maintain. The tables are clustered, and every lookup is a filter that lets Parquet
skip row groups.

The copy can be refreshed incrementally from a store. Rows changed since a table was clustered are stored separately
and merged on read, until there are enough of them to justify reclustering the table.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlake.functions.literals import timestamp
from termlake.metrics import checkpoint_with_scan_count
from termlake.operators import narrowing
from termlake.operators.clustering import sort_by_z_order
from termlake.plans.following import follow, get_row_changes
from termlake.schema import EDGES, TERMS, XREFS, Table
from termlake.sources.store import MAX_PUSHED_KEYS, Draft, Snapshot, Store
from termlake.workspace import MaterializedResult, run_concurrently, write_observed

CLUSTERING_COLUMNS = {
    TERMS: ("updated_at", "id", "iri", "term_id"),
    EDGES: ("parent_id", "child_id"),
    XREFS: ("mesh_id", "term_id"),
}

# Target number of row groups per table, subject to the minimum and maximum rows per group.
TARGET_ROW_GROUPS = 256
ROW_GROUP_ROW_LIMITS = (32, 100_000)

# Spark does not push TIMESTAMP_NTZ filters down to Parquet, so the update time is also stored as epoch microseconds.
_TERMS_WITH_MICROS = replace(
    TERMS, columns={**TERMS.columns, "updated_micros": "bigint"}
)

_CLUSTERED_TABLES = {
    table: _TERMS_WITH_MICROS if table is TERMS else table
    for table in CLUSTERING_COLUMNS
}

# For each table, the rows that were upserted or deleted after it was clustered.
RECENT_CHANGE_TABLES = {
    table: Table(
        f"recent_{table.name}",
        {**clustered.columns, "is_removed": "boolean"},
        table.key,
        sort_by=table.key,
    )
    for table, clustered in _CLUSTERED_TABLES.items()
}

# Every lookup scans the recent changes, so they are capped at this fraction of the base table.
MAX_RECENT_FRACTION = 0.05

_SOURCE_VERSION_KEY = "clustered_from"


def _to_epoch_micros(timestamp_col: Column) -> Column:
    return (
        (timestamp_col - timestamp(datetime(1970, 1, 1))).cast("decimal(24, 6)")
        * 1_000_000
    ).cast("bigint")


def _save_with_row_group_size(
    size: int, rows: DataFrame, path: str, **figures: str
) -> MaterializedResult:
    options = {
        "parquet.block.row.count.limit": size,
        "parquet.page.size.row.check.min": min(size, 100),
    }
    count, metrics = write_observed(
        rows, lambda writer: writer.options(**options).parquet(path), **figures
    )
    return MaterializedResult(
        rows.sparkSession.read.schema(rows.schema).parquet(path), count, metrics
    )


def _write_clustered_table(draft: Draft, table: Table, rows: DataFrame) -> None:
    count = rows.count()
    write_fn = partial(
        _save_with_row_group_size,
        min(
            max(count // TARGET_ROW_GROUPS, ROW_GROUP_ROW_LIMITS[0]),
            ROW_GROUP_ROW_LIMITS[1],
        ),
    )
    sorted_df = sort_by_z_order(rows, count, CLUSTERING_COLUMNS[table], table.key)
    output_df = (
        sorted_df.withColumn("updated_micros", _to_epoch_micros(F.col("updated_at")))
        if table is TERMS
        else sorted_df
    )
    draft.replace_with(write_fn, table, output_df)
    if draft.size(RECENT_CHANGE_TABLES[table]):
        draft.replace(
            RECENT_CHANGE_TABLES[table],
            draft.read(RECENT_CHANGE_TABLES[table]).limit(0),
        )


def publish_clustered(store: Store, tables: Mapping[Table, DataFrame]) -> Snapshot:
    """Publish the terms, edges or cross-references, each Z-ordered by its ``CLUSTERING_COLUMNS``."""
    draft = store.draft()
    draft.notes.pop(_SOURCE_VERSION_KEY, None)
    run_concurrently(
        store.spark,
        *(
            partial(_write_clustered_table, draft, table, rows)
            for table, rows in tables.items()
        ),
    )
    return draft.publish()


def refresh_clustered(
    target: Store, source: Store, max_recent_fraction: float = MAX_RECENT_FRACTION
) -> Snapshot:
    """Refresh a clustered copy to the latest version of ``source``, across any number of loads and deletions.

    Only changed rows are written. A table is reclustered if its ``RECENT_CHANGE_TABLES`` rows would exceed
    ``max_recent_fraction`` of its size. All tables are reclustered if the copy was not already tracking this source.
    """

    def refresh_table(
        draft: Draft, before: Snapshot | None, after: Snapshot, table: Table
    ) -> None:
        if before:
            changes = get_row_changes(before, after, table)
            if not changes.count:
                return
            if draft.size(
                RECENT_CHANGE_TABLES[table]
            ) + changes.count <= max_recent_fraction * draft.size(table):
                draft.upsert(RECENT_CHANGE_TABLES[table], changes.rows)
                return
        _write_clustered_table(draft, table, after.read(table))

    def refresh_all(draft: Draft, before: Snapshot | None, after: Snapshot) -> None:
        run_concurrently(
            target.spark,
            *(
                partial(refresh_table, draft, before, after, table)
                for table in CLUSTERING_COLUMNS
            ),
        )

    return follow(target, source, _SOURCE_VERSION_KEY, refresh_all)


@dataclass(frozen=True)
class LookupResult:
    """The matching ``rows`` of a lookup, the number of rows scanned, and the total row count of the scanned tables."""

    rows: DataFrame
    rows_read: int
    rows_stored: int


@dataclass(frozen=True)
class TermLookup:
    """Looks up distinct terms. Strings must match exactly, and unknown values and orphans return no rows.

    Results are correct for any snapshot of any store. A clustered copy reduces the amount of data scanned.
    """

    stored: Snapshot

    def by_iri(self, iris: Collection[str]) -> LookupResult:
        return self._holding(TERMS, "iri", iris)

    def children_of(self, term_ids: Collection[str]) -> LookupResult:
        edges = self._follow(
            self._holding(TERMS, "term_id", term_ids), "id", EDGES, "parent_id"
        )
        return self._follow(edges, "child_id", TERMS, "id")

    def parents_of(self, term_ids: Collection[str]) -> LookupResult:
        edges = self._follow(
            self._holding(TERMS, "term_id", term_ids), "id", EDGES, "child_id"
        )
        return self._follow(edges, "parent_id", TERMS, "id")

    def by_mesh_id(self, mesh_ids: Collection[str]) -> LookupResult:
        return self._follow(
            self._holding(XREFS, "mesh_id", mesh_ids), "term_id", TERMS, "id"
        )

    def updated_within(self, start: datetime, end: datetime) -> LookupResult:
        """Return the terms last updated between ``start`` (inclusive) and ``end`` (exclusive)."""
        in_range = (F.col("updated_at") >= timestamp(start)) & (
            F.col("updated_at") < timestamp(end)
        )
        micros = F.col("updated_micros")
        pushdown_filter = micros.isNull() | micros.between(
            _to_epoch_micros(timestamp(start)), _to_epoch_micros(timestamp(end))
        )
        return self._measured(
            TERMS, self._rows(TERMS).filter(in_range & pushdown_filter)
        )

    def _rows(self, table: Table) -> DataFrame:
        """Read a table with its recent changes applied. Filters on the result are pushed down to the clustered files."""
        rows = self.stored.read(_CLUSTERED_TABLES[table])
        if not self.stored.size(RECENT_CHANGE_TABLES[table]):
            return rows
        changes = self.stored.read(RECENT_CHANGE_TABLES[table])
        return rows.join(changes, "id", "left_anti").unionByName(
            changes.filter("NOT is_removed").drop("is_removed")
        )

    def _measured(self, table: Table, rows: DataFrame) -> LookupResult:
        rows_stored = self.stored.size(table) + self.stored.size(
            RECENT_CHANGE_TABLES[table]
        )
        return LookupResult(
            *checkpoint_with_scan_count(rows.select(*table.columns)), rows_stored
        )

    def _holding(self, table: Table, column: str, values: Collection) -> LookupResult:
        can_push_down = len(values) <= MAX_PUSHED_KEYS
        predicate = (
            narrowing.isin_with_pushdown(column, values)
            if can_push_down
            else F.col(column).isin(*values)
        )
        return self._measured(table, self._rows(table).filter(predicate))

    def _follow(
        self, previous: LookupResult, source_column: str, table: Table, column: str
    ) -> LookupResult:
        """Return the rows whose ``column`` matches ``source_column`` in ``previous``. Matches may be one-to-many."""
        values = previous.rows.select(source_column).take(MAX_PUSHED_KEYS + 1)
        if len(values) <= MAX_PUSHED_KEYS:
            result = self._holding(table, column, [value for (value,) in values])
        else:
            keys = narrowing.save_distinct_keys(previous.rows, source_column)
            result = self._measured(
                table,
                narrowing.filter_by_runtime_filter(self._rows(table), column, keys),
            )
            keys.discard()
        return LookupResult(
            result.rows,
            previous.rows_read + result.rows_read,
            previous.rows_stored + result.rows_stored,
        )
