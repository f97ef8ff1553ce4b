"""Drills that check load recovery, idempotency and concurrency. Run them against a copy of a catalogue."""

from datetime import datetime
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.functions.reshape import union_by_name
from termlake.plans.load import LoadResult, load
from termlake.schema import EDGES, STORED_TABLES, XREFS, Table
from termlake.sources.store import Snapshot, Store
from termlake.sources.tables import TableReader
from termlake.workspace import run_concurrently


class InjectedFailure(InterruptedError):
    """Raised by a drill to deliberately interrupt a load."""


def simulate_load_restart(
    store: Store, landing: TableReader, run_time: datetime
) -> Snapshot:
    """Interrupt an incremental load after its terms and synonyms are written, then rerun it to completion."""

    def inject_failure(table: Table) -> None:
        if table in (EDGES, XREFS):
            raise InjectedFailure(f"stopped before writing {table.name}")

    try:
        load(
            store,
            landing,
            "incremental",
            run_time=run_time,
            before_write=inject_failure,
        )
    except InjectedFailure:
        load(store, landing, "incremental", run_time=run_time)
        return store.current()
    raise RuntimeError("the first load was not stopped")


def simulate_concurrent_loads(
    store: Store,
    landing: TableReader,
    first_run_time: datetime,
    second_run_time: datetime,
) -> list[LoadResult]:
    """Start a full load during an incremental load, and let the incremental load publish while the full load runs."""
    first_writing = Event()
    second_writing = Event()
    first_finished = Event()

    def run_load(
        mode: str, run_time: datetime, ready_event: Event, resume_event: Event
    ) -> LoadResult:
        def signal_and_wait(_: Table) -> None:
            ready_event.set()
            resume_event.wait()

        try:
            return load(
                store, landing, mode, run_time=run_time, before_write=signal_and_wait
            )
        finally:
            ready_event.set()
            first_finished.set()

    def run_second_load() -> LoadResult:
        first_writing.wait()
        return run_load("full", second_run_time, second_writing, first_finished)

    return run_concurrently(
        store.spark,
        lambda: run_load("incremental", first_run_time, first_writing, second_writing),
        run_second_load,
    )


def check_full_load_idempotency(
    store: Store,
    landing: TableReader,
    first_run_time: datetime,
    second_run_time: datetime,
) -> DataFrame:
    """Run the same full load twice and report each table's row counts and how many rows the second run changed.

    Rows are compared by 64-bit digests of all their columns.
    """
    before = store.current()
    load(store, landing, "full", run_time=first_run_time)
    after_first = store.current()
    load(store, landing, "full", run_time=second_run_time)
    after_second = store.current()

    def compare_snapshots(table: Table) -> DataFrame:
        # xxhash64 skips nulls, so include a null indicator for each column.
        digest = f"xxhash64({', '.join(f'{name}, isnull({name})' for name in table.columns)})"
        versioned_rows = union_by_name(
            snapshot.read(table).selectExpr(
                *table.key, f"{version} AS version", f"{digest} AS row"
            )
            for version, snapshot in enumerate((after_first, after_second), 1)
        )
        key_stats = versioned_rows.groupBy(*table.key).agg(
            *(
                F.expr(f"count_if(version = {version}) AS in_{version}")
                for version in (1, 2)
            ),
            F.expr(
                "first(row) FILTER (WHERE version = 1) <=> first(row) FILTER (WHERE version = 2) AS same"
            ),
        )
        return union_by_name(
            [key_stats, before.read(table).selectExpr("1 AS in_0")]
        ).selectExpr(
            f"'{table.name}' AS table_name",
            "coalesce(sum(in_0), 0) AS rows_before",
            "coalesce(sum(in_1), 0) AS rows_after_first",
            "coalesce(sum(in_2), 0) AS rows_after_second",
            "count_if(in_1 > 0 AND NOT same) AS rows_changed",
        )

    return union_by_name(map(compare_snapshots, STORED_TABLES))
