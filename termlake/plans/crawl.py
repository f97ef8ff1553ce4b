"""Crawl each vocabulary's pages and linked parent documents, and write every response to the landing zone.

Pages are requested in batches (waves) across all feeds. Page 0 usually reports the total page count, and the next
batch or two fetch the rest. Feeds without a total are paginated in batches that double in size. Parent documents
are then fetched in a few equally sized batches. Each batch is persisted before the next begins, and successful
requests are not repeated, so an interrupted or incomplete crawl can be resumed by rerunning it.
"""

import logging
import math
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termlake.functions.responses import is_successful_response
from termlake.operators.changes import with_change_status
from termlake.operators.cleaning import clean
from termlake.operators.feed import (
    PAGE,
    Feeds,
    audit_feeds,
    explode_page_range,
    compute_page_states,
)
from termlake.operators.parents import chosen_links
from termlake.schema import FEED_PAGES, PARENT_DOCS
from termlake.sources.http import Client
from termlake.sources.tables import TableReader
from termlake.workspace import run_concurrently, materialize, save_scratch

log = logging.getLogger(__name__)

# Minimum number of pages per batch for a feed that reports no total.
MIN_WAVE_PAGES = 16

# A reported total may be wrong, so a batch extends to at most this multiple of the pages read so far.
MAX_WAVE_GROWTH = 256

# An interruption loses at most one batch of parent responses. Each batch costs several Spark jobs regardless of
# size, so a fetch that would need more than MAX_WAVES batches of WAVE_URLS links uses larger batches instead.
WAVE_URLS = 10_000
MAX_WAVES = 16


@dataclass(frozen=True)
class CrawlProgress:
    """URL counts for a crawl: total (``urls``), processed (``done``) and successful (``answered``)."""

    urls: int
    done: int
    answered: int

    @property
    def success_rate(self) -> float | None:
        return self.answered / self.urls if self.urls else None


def fetch_parents(
    landing: TableReader,
    client: Client,
    urls: DataFrame,
    wave_urls: int | None = None,
    finishes: Column | None = None,
) -> CrawlProgress:
    """Fetch each distinct pending ``url`` into the landing zone, logging progress after every batch.

    ``finishes`` is a predicate on stored requests that marks a URL as complete, so it is not retried. It defaults
    to a successful response or a 404. ``wave_urls`` sets the batch size, with no cap on the number of batches.
    """
    landing.prepare(PARENT_DOCS)
    request_history = landing.parent_docs.groupBy("url").agg(
        F.max("attempt").alias("last_attempt"),
        F.some(is_successful_response()).alias("answered"),
        F.some(
            is_successful_response() | (F.col("status") == 404)
            if finishes is None
            else finishes
        ).alias("finished"),
    )
    queue = (
        urls.select("url")
        .distinct()
        .join(request_history, "url", "left")
        .fillna(0)
        .withColumn("turn", F.hash("url"))
    )
    url_states = save_scratch(
        queue.sort("turn"),
        done="count_if(finished)",
        answered="count_if(finished AND answered)",
    )
    progress = CrawlProgress(url_states.count, **url_states.figures)
    num_pending = progress.urls - progress.done
    num_batches = (
        math.ceil(num_pending / wave_urls)
        if wave_urls
        else min(math.ceil(num_pending / WAVE_URLS), MAX_WAVES)
    )
    for batch_index in range(num_batches):
        hash_start, hash_end = (
            2**32 * bound // num_batches - 2**31
            for bound in (batch_index, batch_index + 1)
        )
        batch_urls = url_states.rows.filter(
            f"finished IS NOT TRUE AND turn BETWEEN {hash_start} AND {hash_end - 1}"
        )
        responses = save_scratch(
            client.fetch(batch_urls.select("url", "last_attempt"), PARENT_DOCS.ddl)
        )
        batch_counts = responses.rows.agg(
            F.count_distinct("url"), F.count_if(is_successful_response())
        )
        _, (num_processed, num_successful) = run_concurrently(
            landing.spark,
            partial(landing.land, PARENT_DOCS, responses.rows),
            batch_counts.first,
        )
        responses.discard()
        progress = CrawlProgress(
            progress.urls,
            progress.done + num_processed,
            progress.answered + num_successful,
        )
        log_args = (
            progress.done,
            progress.urls,
            progress.answered,
            progress.done - progress.answered,
        )
        log.info("parent documents: %d of %d done, %d answered, %d failed", *log_args)
    url_states.discard()
    if progress.urls:
        log.info("parent documents: %.1f%% answered", 100 * progress.success_rate)
    return progress


@dataclass(frozen=True)
class Crawler:
    """Crawls vocabulary feeds into a landing folder.

    Attributes:
        page_url: the page URL template, with ``{vocabulary}`` and ``{page}`` placeholders.
        limit: if positive, stop paginating a feed once it has returned this many entries.
        wave_urls: if set, the approximate number of parent URLs to request before persisting their responses.
    """

    landing: TableReader
    page_url: str
    client: Client = field(default_factory=Client)
    limit: int = 0
    wave_urls: int | None = None

    def __post_init__(self):
        if "{page}" not in self.page_url:
            raise ValueError("page_url must contain {page}")

    def run(
        self, vocabularies: DataFrame, stored_terms: DataFrame | None = None
    ) -> None:
        """Crawl the feeds listed in the ``vocabulary`` column.

        For an incremental load, pass ``stored_terms`` to fetch parents only for changed
        entries, which avoids most requests.
        """
        for table in (FEED_PAGES, PARENT_DOCS):
            self.landing.prepare(table)
        self._fetch_pages(materialize(vocabularies.select("vocabulary").distinct()))
        entries = clean(Feeds(self.landing.feed_pages).entries(self.limit))
        if stored_terms is not None:
            entries = with_change_status(entries, stored_terms).filter(
                "verdict <> 'unchanged'"
            )
        fetch_parents(self.landing, self.client, chosen_links(entries), self.wave_urls)

    def _fetch_pages(self, vocabularies: DataFrame) -> None:
        page_states = materialize(compute_page_states(self.landing.feed_pages))
        failed_pages = (
            page_states.filter("page_state = 'failed'")
            .join(vocabularies, "vocabulary")
            .select(*PAGE, "last_attempt")
        )
        pending_pages = self._next_pages(vocabularies, page_states).union(failed_pages)
        url = F.replace(
            F.lit(self.page_url), F.lit("{page}"), F.col("page_no").cast("string")
        )
        url = F.replace(url, F.lit("{vocabulary}"), F.url_encode("vocabulary"))
        while (
            responses := save_scratch(
                self.client.fetch(pending_pages.withColumn("url", url), FEED_PAGES.ddl)
            )
        ).count:
            log.info("landing %d page responses", responses.count)
            updated_states = page_states.join(responses.rows, PAGE, "left_anti").union(
                compute_page_states(responses.rows)
            )
            _, page_states = run_concurrently(
                self.landing.spark,
                partial(self.landing.land, FEED_PAGES, responses.rows),
                partial(materialize, updated_states),
            )
            responses.discard()
            pending_pages = self._next_pages(vocabularies, page_states)

    def _next_pages(self, vocabularies: DataFrame, page_states: DataFrame) -> DataFrame:
        """Return the next batch of pages for each feed that ends only because a page has not been requested yet."""
        progress = audit_feeds(
            page_states,
            F.expr("max(total_pages) AS total"),
            F.expr("max(term_count) AS page_size"),
        )
        incomplete_feeds = (
            vocabularies.join(progress, "vocabulary", "left")
            .filter("end_reason IS NULL OR end_reason = 'absent'")
            .fillna(0)
        )
        last_page_expr = f"""CASE WHEN pages_read = 0 THEN 0
                        WHEN total > pages_read THEN least(total, pages_read * {MAX_WAVE_GROWTH}) - 1
                        ELSE pages_read + greatest(pages_read, {MIN_WAVE_PAGES}) - 1 END"""
        if self.limit:
            last_page_expr = f"least({last_page_expr}, pages_read + ceil(({self.limit} - entries_read) / greatest(page_size, 1)) - 1)"
        pages = explode_page_range(
            incomplete_feeds.withColumn("last", F.expr(last_page_expr)),
            "pages_read",
            "last",
        )
        return pages.join(page_states, PAGE, "left_anti").selectExpr(
            *PAGE, "0 AS last_attempt"
        )
