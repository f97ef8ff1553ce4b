"""Incremental load for repeated crawls, in which most pages are unchanged.

A plain incremental load parses and shuffles every response body, although it needs only the term hashes from an
unchanged page. This load caches those hashes for each parsed page, along with the SHA-256 of its body. A page is
skipped if its first successful response has the same digest and all its cached hashes match the catalog. Its body is
still scanned, but is not parsed, shuffled or written.

Cache entries depend only on the page body, and every run checks them against the catalog. Other loads, deletions and
failed runs therefore cannot invalidate the cache, and losing it only costs time. It is stored in ``<store>/known_pages``.

Pages with rejected entries are always parsed, so each run reports every rejection. Adding a term to a feed or
removing one shifts the subsequent entries, so their pages are parsed again too.
"""

from contextlib import suppress
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.operators.feed import PAGE, Feeds
from termlake.operators.narrowing import materialize_candidate_rows
from termlake.plans.load import Load, LoadResult, run_logged_load
from termlake.plans.merging import drop_unchanged_entries
from termlake.schema import FEED_PAGES, Table
from termlake.sources.store import ConcurrentWriteError, Draft, Snapshot, Store
from termlake.sources.tables import TableReader
from termlake.workspace import MaterializedResult, run_concurrently, save_scratch

_PAGE_METADATA_COLUMNS = ("term_count", "page_number", "total_pages")

KNOWN_PAGES = Table(
    "known_pages",
    {
        **{name: FEED_PAGES.columns[name] for name in PAGE},
        "digest": "string",
        **dict.fromkeys(_PAGE_METADATA_COLUMNS, "bigint"),
        "terms": "array<struct<term_id:string,content_hash:string>>",
    },
    key=tuple(PAGE),
    sort_by=tuple(PAGE),
    bucket_by=tuple(PAGE),
)

# Each row holds a whole page of terms, so these buckets have fewer rows than the catalog's.
PAGES_PER_BUCKET = 20_000

SKIPPED_PAGES = "skipped_pages"


def load_recrawl(
    store: Store, landing: TableReader, run_time: datetime | None = None
) -> LoadResult:
    """Produce the same catalog, counters and reports as an incremental ``load``, without parsing unchanged pages.

    An additional ``SKIPPED_PAGES`` report lists those pages, including any past the end of a feed. The first recrawl
    load of a store skips no pages.
    """
    cache_store = Store(store.spark, store.folder / KNOWN_PAGES.name)
    return run_logged_load(
        store,
        "incremental",
        partial(_RecrawlLoad, landing=landing, memory=cache_store),
        run_time,
    )


@dataclass
class _RecrawlLoad(Load):
    memory: Store = field(kw_only=True)

    def write(self) -> dict[Table, DataFrame]:
        requests = self.landing.feed_pages
        known = self.memory.draft()
        responses = save_scratch(_first_successful_responses(requests))
        skipped = self.reports.write(
            SKIPPED_PAGES, self._unchanged_pages(known, responses)
        )
        if skipped.count:
            join_keys = list(FEED_PAGES.key)
            requests = materialize_candidate_rows(
                requests,
                requests.select(*join_keys).join(skipped.rows, join_keys, "left_anti"),
            )
        feeds = Feeds(
            requests,
            skipped.rows.selectExpr("*", "200 AS status", "attempt AS answer_attempt"),
        )
        entries = self._entries_of(feeds)
        accepted = self._accept(entries)
        self.run.terms_fetched = self.audit.figures["entries"]
        self.run.terms_skipped = self.run.terms_fetched - accepted.count
        written, _ = run_concurrently(
            self.draft.spark,
            partial(self._merge, accepted),
            partial(_update_known_pages, known, responses, feeds, entries),
        )
        return written

    def _unchanged_pages(
        self, known: Snapshot, answers: MaterializedResult
    ) -> DataFrame:
        """Return metadata for pages whose body digest matches the cache and whose term hashes all match the catalog."""
        joined_df = known.look_up(
            KNOWN_PAGES,
            answers.rows,
            answers.count,
            "digest",
            *_PAGE_METADATA_COLUMNS,
            "terms",
        )
        cache_hits = (
            joined_df.filter("digest = stored.digest")
            .select(*FEED_PAGES.key, "stored.*")
            .drop("digest")
        )
        pages = save_scratch(cache_hits, entries="coalesce(sum(term_count), 0)")
        page_metadata = pages.rows.drop("terms")
        if not pages.count:
            return page_metadata
        changed_df = drop_unchanged_entries(
            self.draft,
            pages.rows.select(*PAGE, F.inline("terms")),
            pages.figures["entries"],
        )
        return page_metadata.join(changed_df, PAGE, "left_anti")


def _first_successful_responses(requests: DataFrame) -> DataFrame:
    """Return each page's first ``attempt`` with status 200 and the ``digest`` of its body."""
    responses = requests.filter("status = 200").select(
        *FEED_PAGES.key, F.sha2("body", 256).alias("digest")
    )
    return responses.groupBy(*PAGE).agg(
        F.min("attempt").alias("attempt"), F.min_by("digest", "attempt").alias("digest")
    )


def _update_known_pages(
    known: Draft, answers: MaterializedResult, feeds: Feeds, entries: MaterializedResult
) -> None:
    """Cache the parsed pages that have no rejected entries. On a write conflict, the other run's update wins."""
    if not entries.count:
        return
    term_hashes = F.collect_list(F.struct("term_id", "content_hash")).alias("terms")
    valid_pages = (
        entries.rows.groupBy(*PAGE)
        .agg(term_hashes, F.every("valid").alias("valid"))
        .filter("valid")
    )
    used_responses = feeds.states.withColumnRenamed("used_attempt", "attempt").join(
        answers.rows, list(FEED_PAGES.key)
    )
    known.notes["rows_per_bucket"] = PAGES_PER_BUCKET
    if known.upsert(
        KNOWN_PAGES,
        valid_pages.join(used_responses, PAGE).select(*KNOWN_PAGES.columns),
        answers.count,
    ).count:
        with suppress(ConcurrentWriteError):
            known.publish()
