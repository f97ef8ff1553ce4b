"""End-to-end scheduled ingestion from the feed service into the catalogue, using as few requests as possible.

The run is logged before the first request. Pagination stops at the end of each feed, parents are fetched only
for changed entries, and those entries are merged as in an incremental load. Responses are landed in batches,
so a run restarted on the same landing folder requests only what is still missing.
"""

import time
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.functions.reshape import union_by_name
from termlake.operators.feed import FEED_ORDER, compute_page_states
from termlake.operators.merge import latest_per_term
from termlake.operators.parents import chosen_links
from termlake.operators.reports import with_child_counts
from termlake.operators.skew import lookup
from termlake.plans.crawl import fetch_parents
from termlake.plans.load import Load, LoadResult, run_logged_load
from termlake.schema import FEED_PAGES, TERMS, Table
from termlake.sources.feed_source import FeedService
from termlake.sources.http import Client
from termlake.sources.store import Store
from termlake.sources.tables import TableReader
from termlake.workspace import MaterializedResult, run_concurrently, save_scratch

# Batch size in pages per feed. An interrupted run loses at most one batch of responses.
WAVE_PAGES = 1000

# Terminal HTTP statuses: the parent link is not retried, regardless of the response body.
SETTLING_STATUSES = (200, 404)


def build_link_client(**settings) -> Client:
    """Build an HTTP ``Client`` for fetching parent links."""
    return Client(**settings, is_final=lambda status, body: status in SETTLING_STATUSES)


def _next_pages(requests: DataFrame) -> dict[str, int | None]:
    """Return the next page number for each feed in ``requests``, or None if its last page ended pagination."""
    next_page = F.expr(
        "max_by(if(page_state = 'ok' AND NOT says_last, page_no + 1, NULL), page_no)"
    )
    return dict(
        compute_page_states(requests).groupBy("vocabulary").agg(next_page).collect()
    )


def page_through(
    landing: TableReader, service: FeedService, vocabularies: Collection[str]
) -> None:
    """Fetch and land each feed until pagination ends, resuming after any previously landed pages."""
    landing.prepare(FEED_PAGES)
    resume_pages = _next_pages(landing.feed_pages)
    next_pages = {name: resume_pages.get(name, 0) for name in vocabularies}
    while page_ranges := {
        name: range(start, start + WAVE_PAGES)
        for name, start in next_pages.items()
        if start is not None
    }:
        batch = save_scratch(service.read(landing.spark, page_ranges))
        _, next_pages = run_concurrently(
            landing.spark,
            partial(landing.land, FEED_PAGES, batch.rows),
            partial(_next_pages, batch.rows),
        )
        batch.discard()


@dataclass(kw_only=True)
class _FetchingLoad(Load):
    service: FeedService
    links: Client
    vocabularies: Collection[str]

    def write(self) -> dict[Table, DataFrame]:
        durations = {}

        def run_timed(phase: str, func, *args):
            start_time = time.monotonic()
            try:
                return func(*args)
            finally:
                durations[f"{phase}_seconds"] = round(time.monotonic() - start_time, 3)

        try:
            run_timed(
                "page_fetch",
                page_through,
                self.landing,
                self.service,
                self.vocabularies,
            )
            accepted, parent_links = run_timed("compare", self._choose)
            is_final_attempt = F.col("status").isin(*SETTLING_STATUSES) | (
                F.col("attempt") >= self.links.attempts
            )
            run_timed(
                "parent_fetch",
                partial(fetch_parents, finishes=is_final_attempt),
                self.landing,
                self.links,
                parent_links.rows,
            )
            return run_timed("merge", self._merge, accepted)
        finally:
            self.reports.report(durations)

    def _choose(self) -> tuple[MaterializedResult, MaterializedResult]:
        """Return the entries to load and their parent links, and report each feed's contribution."""
        accepted = self._accept(self._read_entries())
        entry_counts_df = accepted.rows.groupBy("vocabulary").agg(
            F.count("*").alias("entries")
        )
        parent_links, *_ = run_concurrently(
            self.draft.spark,
            lambda: self.reports.write("chosen_links", chosen_links(accepted.rows)),
            lambda: self.reports.write("loaded_entries", entry_counts_df),
            lambda: self.reports.write(
                "term_origins",
                latest_per_term(accepted.rows, FEED_ORDER, ["vocabulary"]),
            ),
        )
        return accepted, parent_links


def crawl_and_load(
    store: Store,
    landing: TableReader,
    service: FeedService,
    vocabularies: Collection[str],
    links: Client | None = None,
    run_time: datetime | None = None,
) -> LoadResult:
    """Fetch the given feeds into ``landing`` and merge their changes into ``store`` in a single logged run.

    ``links`` is the HTTP client for parent documents. Phase durations in seconds are written to ``report.json``.
    """
    fetch_kwargs = {
        "service": service,
        "links": links or build_link_client(),
        "vocabularies": vocabularies,
    }
    return run_logged_load(
        store,
        "incremental",
        partial(_FetchingLoad, landing=landing, **fetch_kwargs),
        run_time,
    )


def summarize_feeds(result: LoadResult, landing: TableReader) -> DataFrame:
    """Aggregate request, skip and write counts per vocabulary from a ``crawl_and_load`` run's reports and tables."""
    audit_df, entry_counts_df, links_df, origins_df = (
        landing.spark.read.parquet(result.reports / name)
        for name in ("feed_audit", "loaded_entries", "chosen_links", "term_origins")
    )
    request_counts_df = landing.parent_docs.groupBy("url").agg(
        F.count("*").alias("parent_requests")
    )
    written_df = with_child_counts(
        result.published.catalog()._replace(terms=result.written[TERMS])
    )
    child_count_cols = ("synonym_count", "parent_count", "mesh_count")
    metric_dfs = [
        audit_df.selectExpr(
            "vocabulary", "requests AS page_requests", "entries_read AS terms_fetched"
        ),
        audit_df.selectExpr("vocabulary", "entries_read AS terms_skipped"),
        entry_counts_df.selectExpr("vocabulary", "-entries AS terms_skipped"),
        lookup(
            links_df.select("vocabulary", "url").distinct(), request_counts_df, "url"
        ).drop("url"),
        written_df.join(origins_df, "term_id").selectExpr(
            "vocabulary", "1 AS terms_written", *child_count_cols
        ),
    ]
    metric_cols = (
        "page_requests",
        "terms_fetched",
        "terms_skipped",
        "parent_requests",
        "terms_written",
        *child_count_cols,
    )
    return (
        union_by_name(metric_dfs)
        .groupBy("vocabulary")
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
        .fillna(0)
    )
