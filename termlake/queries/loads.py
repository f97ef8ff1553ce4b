"""Load jobs for a landed crawl. Each job publishes to its own store and returns results read back from it."""

from datetime import datetime, timedelta
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termlake import cli
from termlake.functions.literals import timestamp, utc_now
from termlake.functions.reshape import union_by_name
from termlake.functions.terms import is_retired
from termlake.operators.comparison import compare, compare_digests
from termlake.operators.reports import with_child_counts, with_child_lists
from termlake.operators.rules import profile_columns
from termlake.plans import backlog, drills, recrawl, replication, sql_access
from termlake.plans.deliveries import with_merge_outcomes
from termlake.plans.digests import refresh_digests
from termlake.plans.load import DEFAULT_LIMIT, LoadResult, load
from termlake.plans.maintenance import diff_snapshots, delete_terms, build_release_notes
from termlake.plans.mirror import mirror
from termlake.queries import RUN_TIME
from termlake.schema import (
    CATALOG_TABLES,
    CHILD_TABLES,
    COUNTER_COLUMNS,
    RUNS,
    STORED_TABLES,
    TERM_CONTENT_COLUMNS,
    TERMS,
)
from termlake.sources import postgres
from termlake.sources.backup import back_up_tables, restore
from termlake.sources.outputs import JobOutputs
from termlake.sources.sql_tables import SqlTables
from termlake.sources.tables import TableReader
from termlake.workspace import run_concurrently


def _load_into_empty_store(
    reader: TableReader, outputs: JobOutputs, mode: str, limit: int = 0
) -> DataFrame:
    store = outputs.new_store()
    load(store, reader, mode, limit)
    return with_child_lists(store.current().catalog()).drop("created_at", "updated_at")


def _load_into_store_copy(
    reader: TableReader, outputs: JobOutputs, mode: str, run_time: datetime
) -> DataFrame:
    store = outputs.new_store(reader.pick(*STORED_TABLES))
    result = load(store, reader, mode, run_time=run_time)
    terms = with_merge_outcomes(
        with_child_lists(store.current().catalog()), result.outcomes
    )
    return terms.select(*TERMS.columns, "outcome", "synonyms", "parents", "mesh_ids")


def load_full_initial(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build a new catalog from the landed pages and parent documents."""
    return _load_into_empty_store(
        TableReader(spark, data_dir),
        JobOutputs(spark, "load_full_initial", out_dir),
        "full",
    )


def load_test_mode(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Run the load end to end on the first ``limit`` entries of each feed."""
    return _load_into_empty_store(
        TableReader(spark, data_dir),
        JobOutputs(spark, "load_test_mode", out_dir),
        "test",
        limit,
    )


def load_full_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Upsert every feed term into the stored catalog and add its synonyms, edges and cross-references."""
    return _load_into_store_copy(
        TableReader(spark, data_dir),
        JobOutputs(spark, "load_full_refresh", out_dir),
        "full",
        run_time,
    )


def load_incremental(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Merge only new or changed entries, detected by content hash."""
    return _load_into_store_copy(
        TableReader(spark, data_dir),
        JobOutputs(spark, "load_incremental", out_dir),
        "incremental",
        run_time,
    )


def load_release_notes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run an incremental load and return release notes listing the values added to and removed from each term."""
    reader = TableReader(spark, data_dir)
    store = JobOutputs(spark, "load_release_notes", out_dir).new_store(
        reader.pick(*STORED_TABLES)
    )
    before = store.current()
    return build_release_notes(before, load(store, reader, "incremental").published)


def load_recrawl(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the crawl incrementally twice and report, per feed, the pages and entries the second run skipped parsing."""
    reader = TableReader(spark, data_dir)
    store = JobOutputs(spark, "load_recrawl", out_dir).new_store(
        reader.pick(*STORED_TABLES)
    )
    recrawl.load_recrawl(store, reader)
    reports = recrawl.load_recrawl(store, reader).reports
    audit, skipped_pages = (
        spark.read.parquet(reports / name)
        for name in ("feed_audit", recrawl.SKIPPED_PAGES)
    )
    skipped_counts = skipped_pages.groupBy("vocabulary").agg(
        F.count("*").alias("pages"), F.sum("term_count").alias("entries")
    )
    return audit.join(skipped_counts, "vocabulary", "left").selectExpr(
        "vocabulary",
        "pages_read",
        "entries_read",
        "coalesce(pages, 0) AS pages_skipped",
        "coalesce(entries, 0) AS entries_skipped",
    )


def load_entry_point(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """Run the CLI load command in each mode on a separate copy of the store and return the logged runs."""
    reader = TableReader(spark, data_dir)
    outputs = JobOutputs(spark, "load_entry_point", out_dir)

    def run_cli_load(store_name: str, *options: str) -> DataFrame:
        store = outputs.new_store(reader.pick(*STORED_TABLES), store_name)
        path_args = ["--landing", reader.folder.path, "--store", store.folder.path]
        cli.main(
            ["load", *path_args, "--limit", str(limit), *options],
            environ={},
            spark=spark,
        )
        snapshot = store.current()
        return snapshot.read(RUNS).filter(
            F.col("execution_id") == snapshot.last_id(RUNS)
        )

    runs = run_concurrently(
        spark,
        partial(run_cli_load, "full", "--mode", "full"),
        partial(run_cli_load, "incremental", "--mode", "incremental"),
        partial(run_cli_load, "default"),
    )
    return union_by_name(runs).select(
        "execution_mode", "execution_id", "status", *COUNTER_COLUMNS, "error_message"
    )


def load_restart_after_stop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Interrupt an incremental load midway and restart it without losing or duplicating rows."""
    reader = TableReader(spark, data_dir)
    store = JobOutputs(spark, "load_restart_after_stop", out_dir).new_store(
        reader.pick(*STORED_TABLES)
    )
    terms = with_child_counts(
        drills.simulate_load_restart(store, reader, run_time).catalog()
    )
    return terms.select(
        "term_id",
        "iri",
        "label",
        "content_hash",
        "synonym_count",
        "parent_count",
        "mesh_count",
    )


def load_twice(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Check idempotency by rerunning a full load a day later and counting the rows it added or changed per table."""
    reader = TableReader(spark, data_dir)
    store = JobOutputs(spark, "load_twice", out_dir).new_store(
        reader.pick(*STORED_TABLES)
    )
    return drills.check_full_load_idempotency(
        store, reader, run_time, run_time + timedelta(days=1)
    )


def load_two_at_once(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Start a full load one minute into an incremental load and report the store's row counts as each finishes."""
    reader = TableReader(spark, data_dir)
    store = JobOutputs(spark, "load_two_at_once", out_dir).new_store(
        reader.pick(*STORED_TABLES)
    )
    results = drills.simulate_concurrent_loads(
        store, reader, run_time, run_time + timedelta(minutes=1)
    )
    final_snapshot = store.current()
    metric_names = (
        "total_terms",
        "total_synonyms",
        "total_relationships",
        "total_mesh_refs",
        "runs_open",
        "terms_created",
    )

    def compute_metrics(result: LoadResult) -> DataFrame:
        open_runs = result.published.read(RUNS).filter("status = 'running'")
        created_terms = final_snapshot.read(TERMS).filter(
            F.col("created_at") == timestamp(result.run.started_at)
        )
        metric_inputs = zip(
            metric_names, (*result.published.catalog(), open_runs, created_terms)
        )
        return union_by_name(
            df.selectExpr(f"'{name}' AS name") for name, df in metric_inputs
        ).selectExpr(
            f"{result.run.execution_id}L AS execution_id",
            *(f"count_if(name = '{name}') AS {name}" for name in metric_names),
        )

    run_metrics = final_snapshot.read(RUNS).join(
        union_by_name(map(compute_metrics, results)), "execution_id"
    )
    return run_metrics.select(
        "execution_mode", "execution_id", "status", *COUNTER_COLUMNS, *metric_names
    )


def load_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Backfill all deliveries as if they were loaded incrementally in order, and count the writes per term."""
    reader = TableReader(spark, data_dir)
    outputs = JobOutputs(spark, "load_backfill", out_dir)
    store = outputs.new_store(reader.pick(*CATALOG_TABLES))
    writes_by_term = backlog.catch_up(store, reader.records, outputs, run_time).groupBy(
        "term_id"
    )
    write_stats = writes_by_term.agg(
        F.count("*").alias("write_count"),
        F.max("execution_id").alias("last_execution_id"),
    )
    terms = (
        with_child_counts(store.current().catalog())
        .join(write_stats, "term_id", "left")
        .fillna(0, "write_count")
    )
    count_columns = ("synonym_count", "parent_count", "mesh_count")
    return terms.select(
        "term_id",
        *TERM_CONTENT_COLUMNS,
        "write_count",
        "last_execution_id",
        *count_columns,
    )


def load_postgres_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Run a full load, export its changes with a PostgreSQL upsert script, and return the exported changes."""
    reader = TableReader(spark, data_dir)
    outputs = JobOutputs(spark, "load_postgres_upsert", out_dir)
    result = load(
        outputs.new_store(reader.pick(*STORED_TABLES)),
        reader,
        "full",
        run_time=run_time,
    )
    postgres.export_changes(
        result.written, result.published.read(TERMS), outputs / "export"
    )
    export_reader = TableReader(spark, outputs / "export")
    changes = export_reader.read(postgres.CHANGE_TABLES[TERMS]).selectExpr(
        f"'{TERMS.name}' AS table_name",
        "term_id",
        "iri AS item",
        "label",
        "description",
        "content_hash",
        "outcome",
    )
    for table in CHILD_TABLES:
        inserts = export_reader.read(postgres.CHANGE_TABLES[table])
        changes = changes.union(
            inserts.selectExpr(
                f"'{table.name}'", *inserts.columns[:2], *["NULL"] * 3, "'inserted'"
            )
        )
    return changes


def catalog_sync(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Sync the catalog with the crawl, deleting rows no longer in the source, and return the changed rows."""
    reader = TableReader(spark, data_dir)
    store = JobOutputs(spark, "catalog_sync", out_dir).new_store(
        reader.pick(*STORED_TABLES)
    )
    before = store.current()
    return diff_snapshots(before, mirror(store, reader, run_time).published)


def catalog_compare(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the terms that differ between the incrementally loaded catalog and a full rebuild from the same crawl."""
    reader = TableReader(spark, data_dir)
    outputs = JobOutputs(spark, "catalog_compare", out_dir)
    incremental_result, rebuild_result = run_concurrently(
        spark,
        lambda: load(
            outputs.new_store(reader.pick(*STORED_TABLES), "kept"),
            reader,
            "incremental",
        ),
        lambda: load(outputs.new_store(name="rebuilt"), reader, "full"),
    )
    comparison = compare(
        incremental_result.published.catalog(), rebuild_result.published.catalog()
    )
    outputs.report(comparison.counts)
    return comparison.differences


def catalog_compare_refresh(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the terms that differ in a replica that missed an incremental load and the deletion of retired terms.

    The catalog's existing digests are reused and recomputed only where those two jobs changed it.
    """
    reader = TableReader(spark, data_dir)
    outputs = JobOutputs(spark, "catalog_compare_refresh", out_dir)
    store = outputs.new_store(reader.pick(*STORED_TABLES))
    digest_store = outputs.new_store(name="digests")
    replica_digests = refresh_digests(digest_store, store)
    load(store, reader, "incremental")
    delete_terms(store.draft(), is_retired("label"))
    comparison = compare_digests(replica_digests, refresh_digests(digest_store, store))
    outputs.report(comparison.counts)
    return comparison.differences


def catalog_postgres_sync(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run an incremental load, delete the retired terms, and export the net changes for PostgreSQL.

    Returns each 'written' or 'removed' row in the exported files with its term and its synonym, parent or MeSH id.
    """
    reader = TableReader(spark, data_dir)
    outputs = JobOutputs(spark, "catalog_postgres_sync", out_dir)
    store = outputs.new_store(reader.pick(*STORED_TABLES))
    before = store.current()
    load(store, reader, "incremental")
    delete_terms(store.draft(), is_retired("label"))
    replication.export_changes(before, store.current(), outputs / "export")
    export_reader = TableReader(spark, outputs / "export")
    return union_by_name(
        export_reader.read(export_tables[table]).selectExpr(
            f"'{table.name}' AS table_name",
            f"'{action}' AS action",
            f"{table.bucket_by[0]} AS term_id",
            f"{'string(NULL)' if table is TERMS else table.bucket_by[1]} AS item",
        )
        for action, export_tables in {
            "written": postgres.CHANGE_TABLES,
            "removed": postgres.DELETION_TABLES,
        }.items()
        for table in CATALOG_TABLES
    )


def catalog_sql_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Copy the catalog into SQL tables, insert new rows omitting columns with defaults, and audit those columns.

    A unique ``database`` name is generated unless one is given. The name is recorded in the job report.
    """
    reader = TableReader(spark, data_dir)
    outputs = JobOutputs(spark, "catalog_sql_tables", out_dir)
    started_at = utc_now()
    stored_tables = reader.pick(*STORED_TABLES)
    sql_tables = SqlTables(spark, database or f"catalog_{uuid4().hex}", outputs / "sql")
    sql_tables.create()
    sql_tables.add_absent(stored_tables)
    sql_tables.add_absent(
        sql_access.build_inserts_without_defaults(
            stored_tables, reader.records, reader.run_events
        )
    )
    sql_tables.create()
    outputs.report({"database": sql_tables.database})
    return sql_access.audit_defaults(sql_tables, started_at, utc_now())


def catalog_backup_restore(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Back up the catalog as text files, restore it into an empty store and profile every column."""
    outputs = JobOutputs(spark, "catalog_backup_restore", out_dir)
    back_up_tables(
        spark, TableReader(spark, data_dir).pick(*STORED_TABLES), outputs / "backup"
    )
    restored = restore(outputs.new_store(), outputs / "backup")
    return profile_columns({table: restored.read(table) for table in STORED_TABLES})


def catalog_postgres_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the catalog as PostgreSQL COPY files with a load script, and return the raw exported lines."""
    path = JobOutputs(spark, "catalog_postgres_export", out_dir) / "export"
    postgres.export(spark, TableReader(spark, data_dir).pick(*STORED_TABLES), path)
    export_reader = TableReader(spark, path)
    return union_by_name(
        spark.read.text(export_reader.path_of(table)).selectExpr(
            f"'{table.name}' AS table_name", "value AS line"
        )
        for table in STORED_TABLES
    )
