"""Streaming incremental load that respects the end of each feed.

Entries are buffered in the store until ``feed_ends`` releases their page, or are dropped if it skips that page. After
every batch, the catalogue matches an incremental load of all released pages, except that the load's failure rules
do not apply. Some values come from a term's latest entry, which may arrive in any batch. Each such value is tracked
with its entry's position, and when a later entry supersedes it, the rows the stream inserted for it are rolled back.

Only the first batch scans the stored terms. Later batches use key lookups, as described in ``linking``.
"""

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.functions.terms import parent_iris
from termlake.operators.cleaning import rejected_entries, synonym_rows, xref_rows
from termlake.operators.parents import resolve_parent_documents
from termlake.operators.skew import lookup
from termlake.plans.merging import add_absent, drop_unchanged_entries
from termlake.schema import FEED_PAGES, SYNONYMS, TERM_CONTENT_COLUMNS, XREFS, Table
from termlake.session import STATE_SETTINGS
from termlake.sources.store import Draft, Snapshot, Store
from termlake.sources.tables import TableReader
from termlake.streaming import ingest
from termlake.streaming.feed_ends import read_feeds
from termlake.streaming.ingest import POSITION_COLUMNS
from termlake.streaming.job import StreamJob
from termlake.streaming.linking import EdgeResolver, roll_back_inserts
from termlake.workspace import MaterializedResult, run_concurrently, save_scratch

# Maximum number of feeds whose progress is collected and pushed down to the Parquet reader as a filter.
MAX_PUSHED_FEEDS = 50

_ENTRY_COLUMNS = {
    "valid": "boolean",
    **dict.fromkeys(("term_id", *TERM_CONTENT_COLUMNS, "url"), "string"),
    **dict.fromkeys(("synonyms", "mesh_ids"), "array<string>"),
}


class FeedLoad:
    """Streaming load of a single crawl. It must be the store's only writer while it runs.

    Each crawl needs a unique ``name``. Its ``parent_docs`` are read once, in the first batch. Without a
    ``silence`` (inactivity timeout), a truncated feed stays open until ``finish`` is called.

    Attributes:
        feeds: state table with each feed's ``pages_read`` and, once it is closed, its ``end_reason``.
        waiting: state table buffering changed or invalid entries whose page has not been released yet.
        places: state table with the position of the entry that supplied each upserted term's content.
    """

    def __init__(
        self,
        store: Store,
        parent_docs: DataFrame,
        name: str = "feed_load",
        silence: timedelta | None = None,
    ):
        self._store = store
        self._parent_docs = parent_docs
        self._name = name
        self._silence = silence
        self._signals = TableReader(store.spark, store.folder / "signals")

        def define_table(suffix: str, key: dict[str, str], **columns: str) -> Table:
            return ingest.define_state_table(
                f"{name}_{suffix}", key | columns, len(key)
            )

        self.feeds = define_table(
            "feeds", {"vocabulary": "string"}, pages_read="bigint", end_reason="string"
        )
        self.waiting = define_table("waiting", POSITION_COLUMNS, **_ENTRY_COLUMNS)
        self.places = define_table("places", {"term_id": "string"}, **POSITION_COLUMNS)
        self._endings = define_table("endings", {"vocabulary": "string"})
        self._documents = define_table(
            "documents", {"url": "string"}, parent_iris="array<string>"
        )
        self._mesh_ids = define_table(
            "mesh_ids",
            {"term_id": "bigint"},
            **POSITION_COLUMNS,
            mesh_ids="array<string>",
        )
        self._linker = EdgeResolver(name)

    def job(self, requests: DataFrame) -> StreamJob:
        """Build the job that loads a stream of page ``requests``."""
        self._signals.prepare(self._endings)
        feed_events = read_feeds(
            requests, self._signals.stream(self._endings), self._silence
        )
        stream_df = ingest.parse_landed_entries(requests).unionByName(
            feed_events, allowMissingColumns=True
        )
        return StreamJob(self._name, stream_df, self._apply, settings=STATE_SETTINGS)

    def finish(self, requests: DataFrame) -> Snapshot:
        """Process all available data, then close any feeds that are still open, as no more input is expected."""
        job = self.job(requests)
        job.catch_up(self._store)
        self._signals.land(self._endings, self._store.current().read(self.feeds))
        job.catch_up(self._store)
        return self._store.current()

    def _apply(self, draft: Draft, batch: MaterializedResult) -> None:
        previous = self._store.at(draft.version - 1)
        baseline = self._store.at(
            draft.notes.setdefault(f"{self._name}.first_version", previous.version)
        )
        closed_feeds = (
            draft.read(self.feeds).filter("end_reason IS NOT NULL").select("vocabulary")
        )
        open_feed_rows = lookup(batch.rows, closed_feeds, "vocabulary", "left_anti")
        progress = open_feed_rows.filter("pages_read IS NOT NULL").select(
            *self.feeds.columns
        )
        releases = open_feed_rows.filter("readable IS NULL AND page_no IS NOT NULL")
        entries_by_status, *_ = run_concurrently(
            draft.spark,
            lambda: self._decide(draft, baseline, batch, progress, releases),
            lambda: draft.upsert(self.feeds, progress),
            lambda: ingest.quarantine_rows(
                draft, ingest.UNREADABLE_PAGES, batch.rows.filter("NOT readable")
            ),
            lambda: self._read_documents(draft),
            lambda: self._linker.begin(draft, previous),
        )
        handlers = {
            "waiting": lambda entries: draft.append(self.waiting, entries.rows),
            "leaving": partial(draft.delete, self.waiting),
            "rejected": lambda entries: ingest.quarantine_rows(
                draft, ingest.REJECTED_ENTRIES, rejected_entries(entries.rows)
            ),
            "loading": partial(self._merge, draft, previous, baseline),
        }
        run_concurrently(
            draft.spark,
            *(
                partial(handlers[status], entries)
                for status, entries in entries_by_status.items()
                if entries.count
            ),
        )

    def _read_documents(self, draft: Draft) -> None:
        if not draft.has(self._documents):
            resolved_docs = resolve_parent_documents(self._parent_docs).filter(
                "parent_refs IS NOT NULL"
            )
            documents = resolved_docs.select(
                "url", parent_iris("parent_refs").alias("parent_iris")
            )
            draft.replace(self._documents, documents, self._parent_docs.count())

    def _due(self, draft: Draft, progress: DataFrame) -> DataFrame:
        """Return buffered entries whose page was reached or whose feed closed, or all if there are too many feeds."""
        buffered = draft.read(self.waiting)
        feeds = progress.take(MAX_PUSHED_FEEDS + 1) if draft.size(self.waiting) else []
        if len(feeds) > MAX_PUSHED_FEEDS:
            return buffered
        is_due = F.lit(False)
        for feed in feeds:
            page_filter = (
                F.lit(True) if feed.end_reason else F.col("page_no") < feed.pages_read
            )
            is_due |= (F.col("vocabulary") == feed.vocabulary) & page_filter
        return buffered.filter(is_due)

    def _decide(
        self,
        draft: Draft,
        baseline: Snapshot,
        batch: MaterializedResult,
        progress: DataFrame,
        releases: DataFrame,
    ) -> dict[str, MaterializedResult]:
        """Classify incoming and buffered entries by processing status.

        Unchanged entries are dropped immediately, as are those of closed feeds, which have no progress or releases.
        """
        invalid = batch.rows.filter("pos IS NOT NULL AND NOT valid")
        incoming = drop_unchanged_entries(
            baseline, batch.rows.filter("valid"), batch.count
        ).unionByName(invalid)
        entries = incoming.selectExpr(
            *self.waiting.columns, "false AS waited"
        ).distinct()
        entries = entries.union(
            self._due(draft, progress).selectExpr(*self.waiting.columns, "true")
        )
        releases = releases.selectExpr(*FEED_PAGES.key, "true AS released")
        enriched = lookup(entries, progress, "vocabulary").join(
            releases, list(FEED_PAGES.key), "left"
        )

        is_pending = "(end_reason IS NULL AND page_no >= pages_read)"
        status_conditions = {
            "waiting": f"NOT waited AND {is_pending}",
            "leaving": f"waited AND NOT {is_pending}",
            "rejected": "released AND NOT valid",
            "loading": "released AND valid",
        }
        count_exprs = {
            status: f"count_if({condition})"
            for status, condition in status_conditions.items()
        }
        materialized = save_scratch(
            enriched.filter(" OR ".join(status_conditions.values())), **count_exprs
        )
        return {
            status: MaterializedResult(
                materialized.rows.filter(condition).select(*self.waiting.columns),
                materialized.figures[status],
                {},
            )
            for status, condition in status_conditions.items()
        }

    def _merge(
        self,
        draft: Draft,
        previous: Snapshot,
        baseline: Snapshot,
        released_entries: MaterializedResult,
    ) -> None:
        upserted_terms = ingest.upsert_latest_terms(
            draft, self.places, released_entries
        )
        entries = ingest.with_internal_ids(draft, released_entries)
        run_concurrently(
            draft.spark,
            lambda: add_absent(
                draft, SYNONYMS, synonym_rows(entries.rows), entries.figures["synonyms"]
            ),
            lambda: self._merge_xrefs(draft, previous, baseline, entries),
            lambda: self._linker.merge(
                draft, previous, baseline, self._links(draft, entries), upserted_terms
            ),
        )

    def _merge_xrefs(
        self,
        draft: Draft,
        previous: Snapshot,
        baseline: Snapshot,
        entries: MaterializedResult,
    ) -> None:
        latest = ingest.advance(
            draft,
            self._mesh_ids,
            entries.rows.filter("mesh_ids IS NOT NULL"),
            entries.count,
        )
        new_xrefs = xref_rows(latest.rows)
        if latest.figures["overturning"]:
            old_xrefs = xref_rows(
                ingest.lookup_batch_keys(previous, self._mesh_ids, latest)
            )
            roll_back_inserts(
                draft,
                baseline,
                XREFS,
                old_xrefs.join(new_xrefs, list(XREFS.bucket_by), "left_anti"),
            )
        if latest.count:
            add_absent(draft, XREFS, new_xrefs, entries.figures["mesh_ids"])

    def _links(self, draft: Draft, entries: MaterializedResult) -> MaterializedResult:
        """Return the entries that have a parent link, joined with the ``parent_iris`` it resolves to."""
        linked_entries = entries.rows.filter("url IS NOT NULL")
        documents = draft.look_up(
            self._documents,
            linked_entries.select("url").distinct(),
            entries.count,
            "parent_iris",
        )
        return replace(
            entries,
            rows=lookup(
                linked_entries, documents.select("url", "stored.parent_iris"), "url"
            ),
        )
