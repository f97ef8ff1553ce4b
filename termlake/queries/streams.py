"""Backfill each streaming job from full tables over several micro-batches, then read its published output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from termlake.operators.reports import with_child_counts, with_child_lists
from termlake.schema import (
    CATALOG_TABLES,
    FEED_PAGES,
    PARENT_DOCS,
    RECORDS,
    RUN_EVENTS,
    TERM_CONTENT_COLUMNS,
    TERMS,
    Table,
)
from termlake.sources.outputs import JobOutputs
from termlake.sources.store import Snapshot, Store
from termlake.sources.tables import TableReader
from termlake.streaming import deliveries, monitors
from termlake.streaming.backfill import backfill
from termlake.streaming.feed_load import FeedLoad
from termlake.streaming.ingest import page_ingest
from termlake.streaming.job import StreamJob


def _backfill(
    outputs: JobOutputs,
    source_tables: dict[Table, DataFrame],
    job_factory: Callable[..., StreamJob],
    store: Store | None = None,
) -> Snapshot:
    return backfill(
        store or outputs.new_store(),
        TableReader(outputs.spark, outputs / "landing"),
        source_tables,
        job_factory,
    )


def stream_page_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge pages into the catalogue as they arrive, in any order."""
    reader = TableReader(spark, data_dir)
    outputs = JobOutputs(spark, "stream_page_ingest", out_dir)
    store = outputs.new_store(reader.pick(*CATALOG_TABLES))
    snapshot = _backfill(
        outputs,
        reader.pick(FEED_PAGES),
        partial(page_ingest, store, reader.parent_docs),
        store,
    )
    terms = with_child_counts(snapshot.catalog(), distinct=True)
    return terms.select(
        "term_id", *TERM_CONTENT_COLUMNS, "synonym_count", "parent_count", "mesh_count"
    )


def stream_feed_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load pages as they arrive, in any order, excluding those after a gap or past the end of their feed."""
    reader = TableReader(spark, data_dir)
    outputs = JobOutputs(spark, "stream_feed_load", out_dir)
    store = outputs.new_store(reader.pick(*CATALOG_TABLES))
    feed_load = FeedLoad(store, reader.parent_docs)
    last_id = store.current().last_id(TERMS)
    _backfill(outputs, reader.pick(FEED_PAGES), feed_load.job, store)
    snapshot = feed_load.finish(
        TableReader(spark, outputs / "landing").stream(FEED_PAGES)
    )
    terms = with_child_lists(snapshot.catalog()).join(
        snapshot.read(feed_load.places), "term_id", "left"
    )
    outcome_expr = f"CASE WHEN pos IS NULL THEN 'kept' WHEN id > {last_id} THEN 'inserted' ELSE 'updated' END AS outcome"
    list_columns = ("synonyms", "parents", "mesh_ids")
    return terms.selectExpr(
        "term_id",
        *TERM_CONTENT_COLUMNS,
        outcome_expr,
        *list_columns,
        "vocabulary",
        "page_no",
        "pos",
    )


def stream_terms_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert terms from a stream of records. Late-arriving records never overwrite newer ones."""
    reader = TableReader(spark, data_dir)
    outputs = JobOutputs(spark, "stream_terms_upsert", out_dir)
    snapshot = _backfill(
        outputs,
        reader.pick(RECORDS),
        deliveries.terms_upsert,
        outputs.new_store(reader.pick(TERMS)),
    )
    terms = snapshot.read(TERMS).join(
        snapshot.read(deliveries.TERM_SOURCES), "term_id", "left"
    )
    return terms.select(
        "term_id", *TERM_CONTENT_COLUMNS, "created_at", "updated_at", "record_id"
    )


def stream_pending_edges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resolve parent references in a stream of records, where a parent may arrive after its child or not at all."""
    reader = TableReader(spark, data_dir)
    outputs = JobOutputs(spark, "stream_pending_edges", out_dir)
    snapshot = _backfill(
        outputs, reader.pick(RECORDS), partial(deliveries.pending_edges, reader.terms)
    )
    return snapshot.read(deliveries.DELIVERED_EDGES)


def stream_feed_progress(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track each feed's contiguous page range as pages arrive, to determine where a stopped crawl must resume."""
    reader = TableReader(spark, data_dir)
    outputs = JobOutputs(spark, "stream_feed_progress", out_dir)
    return _backfill(outputs, reader.pick(FEED_PAGES), monitors.feed_progress).read(
        monitors.FEED_PROGRESS
    )


def stream_fetch_health(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Monitor rate limiting, server errors and latency of a running crawl in ten-minute windows."""
    reader = TableReader(spark, data_dir)
    outputs = JobOutputs(spark, "stream_fetch_health", out_dir)
    return _backfill(
        outputs, reader.pick(FEED_PAGES, PARENT_DOCS), monitors.fetch_health
    ).read(monitors.FETCH_HEALTH)


def stream_overdue_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag runs that were not closed within an hour, based on the stream of run events."""
    reader = TableReader(spark, data_dir)
    outputs = JobOutputs(spark, "stream_overdue_runs", out_dir)
    return _backfill(outputs, reader.pick(RUN_EVENTS), monitors.overdue_runs).read(
        monitors.OVERDUE_RUNS
    )
