"""The ``termlake`` command-line interface.

Omitted options fall back to the environment variable ``TERMLAKE_<OPTION>``, such as
``TERMLAKE_MODE`` for ``--mode``. The exit code is 0 on success, 1 on failure and 2 for invalid
options, which are rejected before anything is written.
"""

import argparse
import inspect
import logging
import os
import signal
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from termlake import queries, schema
from termlake.functions.literals import create_literal_df, utc_now
from termlake.functions.terms import is_retired
from termlake.operators.comparison import compare, compare_digests
from termlake.plans import (
    backlog,
    duplicates,
    lookups,
    maintenance,
    recrawl,
    replication,
    scheduled,
)
from termlake.plans.crawl import Crawler
from termlake.plans.digests import refresh_digests
from termlake.plans.load import (
    DEFAULT_LIMIT,
    DEFAULT_MODE,
    LoadResult,
    mark_run_failed,
    load,
)
from termlake.plans.mirror import mirror
from termlake.session import build_session
from termlake.sources import postgres
from termlake.sources.backup import back_up_tables, restore
from termlake.sources.buckets import ROWS_PER_BUCKET
from termlake.sources.feed_source import FeedService
from termlake.sources.http import Client
from termlake.sources.outputs import JobOutputs
from termlake.sources.sql_tables import SqlTables
from termlake.sources.store import Store
from termlake.sources.tables import FILES_PER_BATCH, TableReader
from termlake.streaming import deliveries, monitors
from termlake.streaming.feed_load import FeedLoad
from termlake.streaming.ingest import page_ingest
from termlake.streaming.job import StreamJob

log = logging.getLogger("termlake")

LOG_LEVELS = ("DEBUG", "INFO", "WARNING", "ERROR")

# Each job factory takes the store and a function that reads a landing table as a stream.
STREAM_JOBS: dict[
    str, Callable[[Store, Callable[[schema.Table], DataFrame]], StreamJob]
] = {
    "page_ingest": lambda store, stream: page_ingest(
        store, stream(schema.PARENT_DOCS), stream(schema.FEED_PAGES)
    ),
    "terms_upsert": lambda store, stream: deliveries.terms_upsert(
        stream(schema.RECORDS)
    ),
    "pending_edges": lambda store, stream: deliveries.pending_edges(
        store.current().read(schema.TERMS), stream(schema.RECORDS)
    ),
    "feed_progress": lambda store, stream: monitors.feed_progress(
        stream(schema.FEED_PAGES)
    ),
    "fetch_health": lambda store, stream: monitors.fetch_health(
        stream(schema.FEED_PAGES), stream(schema.PARENT_DOCS)
    ),
    "overdue_runs": lambda store, stream: monitors.overdue_runs(
        stream(schema.RUN_EVENTS)
    ),
}


def _get_exit_code(result: LoadResult) -> int:
    return 0 if result.run.status == "success" else 1


def _load(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load a landed crawl into a store."""
    result = load(
        Store(spark, options.store),
        TableReader(spark, options.landing),
        options.mode,
        options.limit,
    )
    return _finish_run(result, options)


def _reload(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load a recrawl incrementally, without parsing unchanged pages."""
    return _finish_run(
        recrawl.load_recrawl(
            Store(spark, options.store), TableReader(spark, options.landing)
        ),
        options,
    )


def _finish_run(result: LoadResult, options: argparse.Namespace) -> int:
    if options.changes_to:
        postgres.export_changes(
            result.written, result.published.read(schema.TERMS), options.changes_to
        )
    return _get_exit_code(result)


def _crawl(spark: SparkSession, options: argparse.Namespace) -> None:
    """Fetch the pages and parent documents required by a load in the same mode."""
    client = Client(delay=options.delay, connections=options.connections)
    limit = options.limit if options.mode == "test" else 0
    crawler = Crawler(
        TableReader(spark, options.landing), options.page_url, client, limit
    )
    stored_terms = (
        Store(spark, options.store).current().read(schema.TERMS)
        if options.mode == "incremental"
        else None
    )
    vocabularies = [
        {"vocabulary": name.strip()} for name in options.vocabularies.split(",")
    ]
    crawler.run(
        create_literal_df(spark, vocabularies, "vocabulary string"), stored_terms
    )


def _sync(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a crawl, then load the landed data."""
    _crawl(spark, options)
    return _load(spark, options)


def _update(spark: SparkSession, options: argparse.Namespace) -> int:
    """Fetch and load changes in a single logged run, using as few requests as possible."""
    rate_limits = {"delay": options.delay, "connections": options.connections}
    service = FeedService(options.page_url, Client(**rate_limits))
    link_client = scheduled.build_link_client(**rate_limits)
    store = Store(spark, options.store)
    landing = TableReader(spark, options.landing)
    vocabularies = [name.strip() for name in options.vocabularies.split(",")]
    return _get_exit_code(
        scheduled.crawl_and_load(store, landing, service, vocabularies, link_client)
    )


def _mirror(spark: SparkSession, options: argparse.Namespace) -> int:
    """Mirror a landed crawl into a store, deleting rows that are no longer in the source."""
    return _get_exit_code(
        mirror(Store(spark, options.store), TableReader(spark, options.landing))
    )


def _follow(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a crawl's pages as they land. Without --every, ingest the remaining pages and finalize the feeds."""
    store = Store(spark, options.store)
    landing = TableReader(spark, options.landing)
    feed_load = FeedLoad(store, landing.parent_docs, options.crawl)
    requests = landing.stream(schema.FEED_PAGES, options.batch_files)
    if options.every:
        feed_load.job(requests).start(store, options.every).awaitTermination()
    else:
        feed_load.finish(requests)


def _catch_up(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest a backlog of landed deliveries, as if each were loaded incrementally in order."""
    store = Store(spark, options.store)
    now = utc_now()
    reports = JobOutputs(
        spark, "catch-up", store.folder / f"backlogs/{now:%Y%m%dT%H%M%S.%f}"
    )
    backlog.catch_up(store, TableReader(spark, options.landing).records, reports, now)


def _abandon(spark: SparkSession, options: argparse.Namespace) -> None:
    """Mark a killed run that is still open in the run log as failed."""
    mark_run_failed(Store(spark, options.store), options.execution_id)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job on a landing folder."""
    store = Store(spark, options.store)
    landing = TableReader(spark, options.landing)
    job = STREAM_JOBS[options.job](
        store, partial(landing.stream, files_per_batch=options.batch_files)
    )
    job.start(store, options.every).awaitTermination()


def _import(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create a store from a folder of existing tables."""
    tables = TableReader(spark, options.data).pick_present(*schema.STORED_TABLES)
    Store.create(spark, options.store, tables, options.bucket_rows)


def _delete(spark: SparkSession, options: argparse.Namespace) -> None:
    """Delete terms from a store, cascading to all rows that reference them."""
    draft = Store(spark, options.store).draft()
    removed = maintenance.delete_terms(draft, options.where or is_retired("label"))
    log.info("removed %d rows", removed.count())


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge terms into target terms, reassigning their synonyms, edges and cross-references."""
    affected_rows = duplicates.merge_terms(
        Store(spark, options.store).draft(), spark.read.parquet(options.pairs)
    )
    log.info("moved or removed %d rows", affected_rows.count())


def _prune(spark: SparkSession, options: argparse.Namespace) -> None:
    """Delete stale synonyms, edges and cross-references that are absent from the latest landed records."""
    draft = Store(spark, options.store).draft()
    removed = maintenance.prune_stale_children(
        draft, TableReader(spark, options.landing).records
    )
    log.info("removed %d rows", removed.count())


def _purge(spark: SparkSession, options: argparse.Namespace) -> None:
    """Delete orphaned synonyms, edges and cross-references that point to a missing term."""
    draft = Store(spark, options.store).draft()
    log.info("removed %d rows", maintenance.purge_orphans(draft).count())


def _backup(spark: SparkSession, options: argparse.Namespace) -> None:
    """Back up a store's catalogue and run log as text files."""
    back_up_tables(
        spark,
        TableReader(spark, options.store).pick_present(*schema.STORED_TABLES),
        options.backup,
    )


def _restore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Restore a backup into an empty store."""
    restore(Store(spark, options.store), options.backup)


def _export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export a store's catalogue and run log for PostgreSQL, with a psql script that loads them."""
    postgres.export(
        spark,
        TableReader(spark, options.store).pick_present(*schema.STORED_TABLES),
        options.to,
    )


def _replicate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export all changes since an earlier store version, including deletes, for PostgreSQL."""
    store = Store(spark, options.store)
    latest_snapshot = store.current()
    replication.export_changes(store.at(options.since), latest_snapshot, options.to)
    log.info(
        "exported up to version %d, which is the next --since", latest_snapshot.version
    )


def _diff(spark: SparkSession, options: argparse.Namespace) -> None:
    """List additions and removals per term since an earlier store version."""
    store = Store(spark, options.store)
    _write_or_show(
        maintenance.build_release_notes(store.at(options.since), store.current()),
        options,
    )


def _compare(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the terms that differ between two catalogues, ignoring internal ids."""
    paths = {"first": options.first, "second": options.second}
    if options.digests:
        digest_stores = {
            name: Store(spark, f"{options.digests}/{name}") for name in paths
        }
        comparison = compare_digests(
            *(
                refresh_digests(digest_stores[name], Store(spark, paths[name]))
                for name in paths
            )
        )
    else:
        comparison = compare(
            *(TableReader(spark, path).catalog for path in paths.values())
        )
    log.info("%s", comparison.counts)
    _write_or_show(comparison.differences, options)


def _cluster(spark: SparkSession, options: argparse.Namespace) -> None:
    """Publish a copy of the terms, edges and cross-references to a store, clustered for lookups."""
    lookups.publish_clustered(
        Store(spark, options.to),
        TableReader(spark, options.data).pick(*lookups.CLUSTERING_COLUMNS),
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Incrementally refresh a store's clustered lookup copy, or create it if it does not exist."""
    lookups.refresh_clustered(Store(spark, options.to), Store(spark, options.store))


_LOOKUPS = {
    "iri": lookups.TermLookup.by_iri,
    "children": lookups.TermLookup.children_of,
    "parents": lookups.TermLookup.parents_of,
    "mesh": lookups.TermLookup.by_mesh_id,
    "updated": lambda term_lookup, timestamps: term_lookup.updated_within(
        *map(datetime.fromisoformat, timestamps)
    ),
}


def _find(spark: SparkSession, options: argparse.Namespace) -> None:
    """Look up terms by IRI, parent or child public id, MeSH id, or update time range."""
    result = _LOOKUPS[options.lookup](
        lookups.TermLookup(Store(spark, options.store).current()), options.values
    )
    log.info("read %d of %d rows", result.rows_read, result.rows_stored)
    _write_or_show(result.rows, options)


def _tables(spark: SparkSession, options: argparse.Namespace) -> None:
    """Create the catalogue's tables in the Spark catalog, with their defaults, and insert any missing rows."""
    tables = SqlTables(spark, options.database, options.to)
    tables.create()
    tables.add_absent(
        TableReader(spark, options.data).pick_present(*schema.STORED_TABLES)
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query."""
    query = queries.get_queries_by_name()[options.name]
    parameters = inspect.signature(query).parameters
    parsers = {
        int: int,
        float: float,
        datetime: datetime.fromisoformat,
        tuple: lambda text: text.split(","),
    }
    overrides = (setting.split("=", 1) for setting in options.parameters)
    arguments = {
        name: parsers.get(type(parameters[name].default), str)(text)
        for name, text in overrides
    }
    _write_or_show(query(spark, options.data, **arguments), options)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run Spark SQL on the tables of a store or folder."""
    reader = TableReader(spark, options.data)
    for table in filter(reader.has, (*schema.STORED_TABLES, *schema.INCOMING_TABLES)):
        reader.read(table).createOrReplaceTempView(table.name)
    _write_or_show(spark.sql(options.statement), options)


def _write_or_show(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.show, truncate=60)


def _make_choice_validator(*choices: str) -> Callable[[str], str]:
    """Build a case-insensitive argparse ``type``. Unlike ``choices``, it also validates environment defaults."""

    def validate_choice(text: str) -> str:
        for choice in choices:
            if choice.lower() == text.lower():
                return choice
        raise argparse.ArgumentTypeError(f"{text!r} is not one of {', '.join(choices)}")

    return validate_choice


def _count(text: str) -> int:
    if not text.isdecimal():
        raise argparse.ArgumentTypeError(f"{text!r} is not a whole number of 0 or more")
    return int(text)


_OPTIONS = {
    "store": {"required": True, "help": "the store's folder"},
    "landing": {
        "required": True,
        "help": "the folder of landed requests, records or run messages",
    },
    "data": {"required": True, "help": "a store, or a folder of tables"},
    "backup": {"required": True, "help": "the backup's folder"},
    "to": {"required": True, "help": "the folder for the export or copy"},
    "changes-to": {
        "help": "a new folder for the load's changes, with a psql script that merges them into PostgreSQL"
    },
    "mode": {
        "type": _make_choice_validator(*schema.MODES),
        "default": DEFAULT_MODE,
        "help": "full, incremental or test (%(default)s)",
    },
    "limit": {
        "type": _count,
        "default": DEFAULT_LIMIT,
        "help": "entries per feed in test mode, 0 for all (%(default)s)",
    },
    "page-url": {
        "required": True,
        "help": "the address of a page, with {vocabulary} and {page} in it",
    },
    "vocabularies": {
        "required": True,
        "help": "the feeds to crawl, separated by commas",
    },
    "delay": {
        "type": float,
        "default": Client.delay,
        "help": "seconds of rest after each request (%(default)s)",
    },
    "connections": {
        "type": _count,
        "default": Client.connections,
        "help": "most requests at one time (%(default)s)",
    },
    "every": {
        "help": "keep running, with a batch this often, such as '1 minute'; by default, catch up and stop"
    },
    "batch-files": {
        "type": _count,
        "default": FILES_PER_BATCH,
        "help": "most landed files per batch (%(default)s)",
    },
    "bucket-rows": {
        "type": _count,
        "default": ROWS_PER_BUCKET,
        "help": "rows per bucket of a table (%(default)s)",
    },
    "where": {"help": "an SQL condition on the terms; by default, the retired terms"},
    "since": {
        "type": _count,
        "required": True,
        "help": "the number of a version, as in the store's versions folder",
    },
    "digests": {
        "help": "a folder that keeps the digests of two stores, which makes later comparisons cheaper"
    },
    "output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "show": {"type": _count, "default": 20, "help": "rows to show (%(default)s)"},
    "log-level": {
        "type": _make_choice_validator(*LOG_LEVELS),
        "help": ", ".join(LOG_LEVELS),
    },
}


def build_parser(environ: Mapping[str, str]) -> argparse.ArgumentParser:
    """Build the argument parser for all commands, with defaults from ``environ``."""
    parser = argparse.ArgumentParser(prog="termlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *option_names: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in (*option_names, "log-level"):
            env_value = environ.get(f"TERMLAKE_{option.upper().replace('-', '_')}")
            override = {"default": env_value, "required": False} if env_value else {}
            subparser.add_argument(f"--{option}", **{**_OPTIONS[option], **override})
        return subparser

    load_options = ("landing", "store", "mode", "limit")
    crawl_options = (*load_options, "page-url", "vocabularies", "delay", "connections")
    add_command("sync", _sync, *crawl_options, "changes-to")
    add_command("crawl", _crawl, *crawl_options)
    add_command("load", _load, *load_options, "changes-to")
    add_command("reload", _reload, "landing", "store", "changes-to")
    add_command(
        "update",
        _update,
        "landing",
        "store",
        "page-url",
        "vocabularies",
        "delay",
        "connections",
    )
    add_command("mirror", _mirror, "landing", "store")
    follow_parser = add_command(
        "follow", _follow, "landing", "store", "every", "batch-files"
    )
    follow_parser.add_argument(
        "crawl", help="a name for this crawl that no other has in the store"
    )
    add_command("catch-up", _catch_up, "landing", "store")
    add_command("abandon", _abandon, "store").add_argument("execution_id", type=_count)
    add_command(
        "stream", _stream, "landing", "store", "every", "batch-files"
    ).add_argument("job", choices=STREAM_JOBS)
    add_command("import", _import, "data", "store", "bucket-rows")
    add_command("delete", _delete, "store", "where")
    add_command("merge", _merge, "store").add_argument(
        "pairs", help="a Parquet table of term_id and kept_term_id"
    )
    add_command("prune", _prune, "store", "landing")
    add_command("purge", _purge, "store")
    add_command("backup", _backup, "store", "backup")
    add_command("restore", _restore, "backup", "store")
    add_command("export", _export, "store", "to")
    add_command("replicate", _replicate, "store", "since", "to")
    add_command("diff", _diff, "store", "since", "output", "show")
    compare_parser = add_command("compare", _compare, "digests", "output", "show")
    for side in ("first", "second"):
        compare_parser.add_argument(side, help=_OPTIONS["data"]["help"])
    add_command("cluster", _cluster, "data", "to")
    add_command("refresh", _refresh, "store", "to")
    find_parser = add_command("find", _find, "store", "output", "show")
    find_parser.add_argument("lookup", choices=_LOOKUPS)
    find_parser.add_argument("values", nargs="+")
    add_command("tables", _tables, "data", "to").add_argument("database")
    add_command("sql", _sql, "data", "output", "show").add_argument("statement")
    query_parser = add_command("query", _query, "data", "output", "show")
    query_parser.add_argument(
        "name",
        choices=queries.get_queries_by_name(),
        metavar="name",
        help="one of: %(choices)s",
    )
    query_parser.add_argument("parameters", nargs="*", metavar="parameter=value")
    return parser


def main(
    arguments: Sequence[str],
    environ: Mapping[str, str] = os.environ,
    spark: SparkSession | None = None,
) -> int:
    """Run one command and return its exit code."""
    options = build_parser(environ).parse_args(arguments)
    if options.log_level:
        log.setLevel(options.log_level)
    try:
        return options.handler(spark or build_session(), options) or 0
    except (Exception, KeyboardInterrupt):
        log.exception("%s failed", arguments[0])
        return 1


def run() -> None:
    """CLI entry point."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    # Treat a scheduler's SIGTERM like Ctrl-C, so that a running load is logged as failed.
    signal.signal(signal.SIGTERM, lambda *_: signal.raise_signal(signal.SIGINT))
    sys.exit(main(sys.argv[1:]))
