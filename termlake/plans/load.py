"""Load one landed crawl into a new catalog version and record it in the run log.

1. Log the run as running.
2. Read each feed to the end, normalize and hash its entries, and reject invalid ones.
   A test load reads only the first entries of each feed. An incremental load drops entries whose
   hash is already stored.
3. Upsert terms and insert any missing synonyms, edges and cross-references.
4. Validate the written rows against the catalog's constraints.
5. Publish all tables and the completed run atomically.

A run that violates a constraint, fails or is killed publishes no catalog changes. In particular, it
cannot commit a term's new hash without its edges, which would cause the next run to skip them.

Runs may execute concurrently, and each updates only its own log row. If another run changes the catalog first,
steps 2 to 5 are retried against the new version, so the result is equivalent to serial execution.

Entries are partitioned to match the buckets of the stored tables, so shuffle volume scales with the crawl size.
"""

import logging
import time
from collections.abc import Callable
from contextlib import suppress
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta
from functools import partial
from traceback import format_exception_only

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termlake.functions.literals import create_literal_df, utc_now
from termlake.operators.cleaning import (
    normalize,
    rejected_entries,
    synonym_rows,
    xref_rows,
)
from termlake.operators.feed import FEED_ORDER, Feeds
from termlake.operators.integrity import get_referenced_term_ids
from termlake.operators.merge import latest_per_term, resolve_edges, resolve_terms
from termlake.operators.narrowing import sieve
from termlake.operators.parents import (
    chosen_links,
    resolve_parent_links,
    resolve_parent_documents,
)
from termlake.operators.rules import count_duplicate_keys
from termlake.operators.skew import lookup
from termlake.plans.merging import (
    add_absent,
    prepare_term_upserts,
    drop_unchanged_entries,
)
from termlake.schema import (
    CATALOG_TABLES,
    CHILD_TABLES,
    EDGES,
    MODES,
    RUNS,
    STORED_TABLES,
    SYNONYMS,
    TERM_CONTENT_COLUMNS,
    TERMS,
    XREFS,
    Table,
)
from termlake.session import rebind_to_session
from termlake.sources.buckets import BucketSpec
from termlake.sources.outputs import JobOutputs
from termlake.sources.store import ConcurrentWriteError, Draft, Snapshot, Store
from termlake.sources.tables import TableReader
from termlake.workspace import (
    COMPACT_CODEC,
    MaterializedResult,
    ScratchStorage,
    run_concurrently,
    save_scratch,
    scratch_scope,
)

log = logging.getLogger(__name__)

DEFAULT_MODE = "test"
DEFAULT_LIMIT = 100

# A run fails after this many concurrent write conflicts.
MAX_ATTEMPTS = 5

# A full load rewrites the terms table if its entry count is at least this fraction of the stored terms.
REWRITE_THRESHOLD = 0.5

# Upper bounds on the number of terms, synonyms and cross-references that a batch of entries can produce.
_ROW_COUNT_EXPRS = {
    TERMS.name: "count_if(valid)",
    SYNONYMS.name: "coalesce(sum(array_size(synonyms)), 0)",
    XREFS.name: "coalesce(sum(array_size(mesh_ids)), 0)",
}


class ConstraintViolationError(Exception):
    """Raised when a load's output violates a constraint and must not be published."""


@dataclass
class Run:
    """One row of the run log. Once its terms are merged, ``fetched = inserted + updated + skipped``."""

    execution_id: int
    started_at: datetime
    execution_mode: str
    completed_at: datetime | None = None
    status: str = "running"
    terms_fetched: int = 0
    terms_inserted: int = 0
    terms_updated: int = 0
    terms_skipped: int = 0
    error_message: str | None = None


@dataclass(frozen=True)
class LoadResult:
    """A completed run, the snapshot that recorded its completion, and the rows it published (none on failure).

    The written terms have an extra ``outcome`` column. ``reports`` is the run's report folder.
    """

    run: Run
    published: Snapshot
    written: dict[Table, DataFrame]
    reports: JobOutputs

    @property
    def outcomes(self) -> DataFrame:
        return self.written[TERMS].select("id", "outcome")


def _validate_options(mode: str, limit: int) -> None:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {', '.join(MODES)}, not {mode!r}")
    if limit < 0:
        raise ValueError(f"limit must not be negative, but is {limit}")


def _upsert_run_row(draft: Draft, run: Run) -> DataFrame:
    return draft.upsert(
        RUNS, create_literal_df(draft.spark, [asdict(run)], RUNS.ddl)
    ).rows


def _open_run(store: Store, started_at: datetime, mode: str) -> Run:
    while True:
        draft = store.draft()
        for table in STORED_TABLES:
            draft.create_if_absent(table)
        run = Run(draft.last_id(RUNS) + 1, started_at, mode)
        _upsert_run_row(draft, run)
        with suppress(ConcurrentWriteError):
            draft.publish()
            return run


def _close_run(
    store: Store, run: Run, changes: Draft | None
) -> tuple[Snapshot, DataFrame]:
    """Publish the run's log row together with any catalog changes, retrying on concurrent run log updates."""
    while True:
        draft = (
            changes.carried_onto(store.current(), CATALOG_TABLES)
            if changes
            else store.draft()
        )
        run_df = _upsert_run_row(draft, run)
        with suppress(ConcurrentWriteError):
            return draft.publish(), run_df


def mark_run_failed(store: Store, execution_id: int) -> None:
    """Mark a run as failed when it was killed before it could log its own failure."""
    row = (
        store.current()
        .read(RUNS)
        .filter(F.col("execution_id") == execution_id)
        .filter("status = 'running'")
        .first()
    )
    if row is None:
        raise ValueError(f"run {execution_id} is not open")
    failure_fields = {
        "completed_at": utc_now(),
        "status": "failed",
        "error_message": "abandoned",
    }
    _close_run(store, Run(**row.asDict() | failure_fields), None)


def load(
    store: Store,
    landing: TableReader,
    mode: str = DEFAULT_MODE,
    limit: int = DEFAULT_LIMIT,
    run_time: datetime | None = None,
    before_write: Callable[[Table], None] = lambda table: None,
) -> LoadResult:
    """Load the pages and parent documents in ``landing`` into ``store``.

    A run that violates a constraint is returned with the status 'failed'. Any other error is logged in the
    same way and then re-raised. A killed run stays open until ``mark_run_failed`` is called.
    Rejected entries and a feed audit are written to ``<store>/runs/<execution_id>``.

    Args:
        mode: 'full', 'incremental' or 'test'.
        limit: maximum entries per feed in a test load; 0 means no limit. Other modes ignore it.
        run_time: the logged start time and the timestamp for written terms; defaults to now.
        before_write: called with each catalog table before it is written. Raising aborts the run.
    """
    _validate_options(mode, limit)
    load_factory = partial(Load, landing=landing, limit=limit if mode == "test" else 0)
    return run_logged_load(store, mode, load_factory, run_time, before_write)


def run_logged_load(
    store: Store,
    mode: str,
    load_factory: Callable[..., "Load"],
    run_time: datetime | None = None,
    before_write: Callable[[Table], None] = lambda table: None,
) -> LoadResult:
    """Open a run, write a draft using a ``Load`` from ``load_factory``, and publish it with the completed run."""
    start_time = time.monotonic()

    def finish_run(
        changes: Draft | None,
        written: dict[Table, DataFrame],
        error_message: str | None = None,
    ) -> LoadResult:
        run.status, run.error_message = (
            "success" if changes else "failed"
        ), error_message
        run.completed_at = run.started_at + timedelta(
            seconds=time.monotonic() - start_time
        )
        published, run_df = _close_run(store, run, changes)
        log.log(logging.INFO if changes else logging.ERROR, "%s", run)
        return LoadResult(run, published, {RUNS: run_df, **written}, reports)

    def fail_run(error_message: str) -> LoadResult:
        empty_tables = {table: store.at(0).read(table) for table in STORED_TABLES}
        return finish_run(
            None,
            empty_tables
            | {TERMS: empty_tables[TERMS].withColumn("outcome", F.lit(""))},
            error_message,
        )

    def attempt_load() -> LoadResult:
        def before_each_table(table: Table) -> None:
            before_write(table)
            draft.require_unchanged(store.current(), CATALOG_TABLES)

        draft = store.draft()
        try:
            with scratch_scope():
                written = load_factory(draft, run, reports, before_each_table).write()
        except ConstraintViolationError as error:
            draft.require_unchanged(store.current(), CATALOG_TABLES)
            return fail_run(str(error))
        return finish_run(draft, written)

    run = _open_run(store, run_time or utc_now(), mode)
    reports = base_reports = JobOutputs(
        store.spark,
        f"run {run.execution_id}",
        store.folder / f"runs/{run.execution_id}",
    )
    try:
        for next_attempt in range(2, MAX_ATTEMPTS + 1):
            with suppress(ConcurrentWriteError):
                return attempt_load()
            log.warning(
                "run %d starts again, because another writer has changed the catalogue",
                run.execution_id,
            )
            reports = JobOutputs(
                store.spark, reports.job, base_reports / f"attempt-{next_attempt}"
            )
        return attempt_load()
    except BaseException as error:
        fail_run("".join(format_exception_only(error)).strip())
        raise


@dataclass
class Load:
    """Writes one run's changes to its draft. A positive ``limit`` caps the number of entries read per feed."""

    draft: Draft
    run: Run
    reports: JobOutputs
    before_write: Callable[[Table], None]
    landing: TableReader
    limit: int = 0
    audit: MaterializedResult | None = None

    def write(self) -> dict[Table, DataFrame]:
        """Write and validate all four tables, update the run's counters, and return the written rows."""
        return self._merge(self._accept(self._read_entries()))

    def _read_entries(self) -> ScratchStorage:
        """Materialize the run's input entries, both valid and invalid, to scratch storage."""
        # Every page read has at least one entry, so the entry limit also bounds the number of pages.
        pages = self.landing.feed_pages
        return self._entries_of(
            Feeds(pages.filter(F.col("page_no") < self.limit) if self.limit else pages)
        )

    def _entries_of(self, feeds: Feeds) -> ScratchStorage:
        entries, self.audit = run_concurrently(
            self.draft.spark,
            partial(
                save_scratch,
                normalize(feeds.entries(self.limit)),
                codec=COMPACT_CODEC,
                **_ROW_COUNT_EXPRS,
            ),
            partial(self._audit, feeds),
        )
        self.run.terms_fetched = entries.count
        return entries

    def _audit(self, feeds: Feeds) -> MaterializedResult:
        """Report how far each feed was read."""
        is_truncated = (
            f"NOT complete AND entries_read < {self.limit}"
            if self.limit
            else "NOT complete"
        )
        metrics = {
            "cut_short": f"count_if({is_truncated})",
            "entries": "coalesce(sum(entries_read), 0)",
        }
        audit = self.reports.write("feed_audit", feeds.audit(), **metrics)
        if audit.figures["cut_short"]:
            log.warning(
                "%d of %d feeds are cut short", audit.figures["cut_short"], audit.count
            )
        return audit

    def _accept(self, entries: MaterializedResult) -> MaterializedResult:
        """Report invalid entries and return the entries to load."""

        def select_entries_to_load() -> MaterializedResult:
            valid_entries = MaterializedResult(
                entries.rows.filter("valid"),
                entries.figures[TERMS.name],
                entries.figures,
            )
            if self.run.execution_mode != "incremental":
                return valid_entries
            bucketed_df = self._term_buckets(valid_entries).grouping(valid_entries.rows)
            changed_df = drop_unchanged_entries(
                self.draft, bucketed_df, valid_entries.count
            )
            return save_scratch(
                rebind_to_session(self.draft.spark, changed_df),
                codec=COMPACT_CODEC,
                **_ROW_COUNT_EXPRS,
            )

        write_rejected = partial(
            self.reports.write, "rejected_entries", rejected_entries(entries.rows)
        )
        accepted, _ = run_concurrently(
            self.draft.spark, select_entries_to_load, write_rejected
        )
        self.run.terms_skipped = entries.count - accepted.count
        return accepted

    def _merge(self, accepted: MaterializedResult) -> dict[Table, DataFrame]:
        spark = self.draft.spark
        # Fail fast on a concurrent write to avoid reading the parent documents unnecessarily.
        self.before_write(TERMS)
        terms, parents = run_concurrently(
            spark,
            lambda: self._write_terms(accepted),
            lambda: self._read_parents(accepted),
        )
        self.run.terms_inserted = terms.figures["inserted"]
        self.run.terms_updated = accepted.count - terms.figures["inserted"]

        def write_term_values(table: Table, pairs: DataFrame) -> MaterializedResult:
            return self._write_children(
                table, resolve_terms(pairs, terms.rows), accepted.figures[table.name]
            )

        latest_mesh_ids = latest_per_term(
            accepted.rows.filter("mesh_ids IS NOT NULL"), FEED_ORDER, ["mesh_ids"]
        )
        linked_terms = self.draft.read_matching(
            TERMS, "iri", parents, "child_iri", "parent_iri"
        )
        *child_results, term_duplicates = run_concurrently(
            spark,
            lambda: write_term_values(SYNONYMS, synonym_rows(accepted.rows)),
            lambda: self._write_edges(resolve_edges(parents.rows, linked_terms)),
            lambda: write_term_values(XREFS, xref_rows(latest_mesh_ids)),
            lambda: repeated_keys({TERMS: self._terms_to_check(terms)}),
        )
        written = {TERMS: terms, **dict(zip(CHILD_TABLES, child_results))}
        self._check(written, linked_terms, term_duplicates)
        return {table: result.rows for table, result in written.items()}

    def _read_parents(self, accepted: MaterializedResult) -> ScratchStorage:
        """Materialize the (child IRI, parent IRI) pairs. Partial loads filter out most unneeded documents first."""
        requests = self.landing.parent_docs
        if self.run.execution_mode != "full":
            requests = sieve(requests, accepted.rows.select("url"), accepted.count)
        pairs = resolve_parent_links(
            chosen_links(accepted.rows), resolve_parent_documents(requests)
        )
        return save_scratch(pairs.select("child_iri", "parent_iri"))

    def _term_buckets(self, entries: MaterializedResult) -> BucketSpec:
        return self.draft.bucketing_for(TERMS, self.draft.size(TERMS) + entries.count)

    def _write_terms(self, accepted: MaterializedResult) -> MaterializedResult:
        """Upsert the latest entry for each term, using a single shuffle for deduplication and bucketing."""
        spark = self.draft.spark
        stored_count = self.draft.size(TERMS)
        bucket_spec = self._term_buckets(accepted)
        latest_df = latest_per_term(
            bucket_spec.grouping(accepted.rows), FEED_ORDER, TERM_CONTENT_COLUMNS
        )
        upserts = prepare_term_upserts(
            self.draft, latest_df, accepted.count, self.run.started_at
        )
        metrics = {
            "inserted": "count_if(outcome = 'inserted')",
            **build_constraint_metrics(TERMS),
        }
        if (
            self.run.execution_mode != "full"
            or accepted.count < REWRITE_THRESHOLD * stored_count
        ):
            patch = self.draft.upsert(TERMS, upserts, accepted.count, **metrics)
            return MaterializedResult(
                rebind_to_session(spark, patch.rows), patch.count, patch.figures
            )
        # Rewrite the whole table, since a patch covering nearly all terms would add a join to every later read.
        unchanged_df = bucket_spec.align(
            self.draft.read_except(TERMS, latest_df)
        ).withColumn("outcome", F.lit("kept"))
        metrics["written"] = "count_if(outcome <> 'kept')"
        result = self.draft.replace_with(
            bucket_spec.write, TERMS, upserts.unionByName(unchanged_df), **metrics
        )
        return MaterializedResult(
            rebind_to_session(spark, result.rows).filter("outcome <> 'kept'"),
            result.figures["written"],
            result.figures,
        )

    def _write_edges(self, candidates: DataFrame) -> MaterializedResult:
        # Before validation, several terms may share an IRI, so the edge count is only known after materializing.
        edges = save_scratch(candidates)
        return self._write_children(EDGES, edges.rows, edges.count)

    def _write_children(
        self, table: Table, candidates: DataFrame, at_most: int
    ) -> MaterializedResult:
        self.before_write(table)
        return add_absent(
            self.draft, table, candidates, at_most, **build_constraint_metrics(table)
        )

    def _terms_to_check(self, written: MaterializedResult) -> DataFrame:
        """Return the terms to check for duplicate keys: all in a full load, otherwise those with a written IRI."""
        return (
            self.draft.read(TERMS)
            if self.run.execution_mode == "full"
            else self._holders_of_iris(written)
        )

    def _holders_of_iris(self, written: MaterializedResult) -> DataFrame:
        iris = written.rows.select("iri").distinct()
        return lookup(
            self.draft.read_matching(TERMS, "iri", written), iris, "iri", "left_semi"
        )

    def _check(
        self,
        written: dict[Table, MaterializedResult],
        linked_terms: DataFrame,
        term_duplicates: dict[str, int],
    ) -> None:
        """Raise if the run violated a constraint. Pre-existing orphan rows are ignored."""
        inserted = {table: written[table].rows for table in CHILD_TABLES}
        known_ids = linked_terms.select("id").union(written[TERMS].rows.select("id"))
        child_duplicates, dangling_ref_count = run_concurrently(
            self.draft.spark,
            lambda: repeated_keys(inserted),
            lambda: get_referenced_term_ids(inserted)
            .join(known_ids, "id", "left_anti")
            .count(),
        )
        violations = {
            **term_duplicates,
            **child_duplicates,
            "links_to_missing_terms": dangling_ref_count,
        }
        for table, result in written.items():
            violations |= {
                f"{table.name}.{rule}": result.figures[rule]
                for rule in build_constraint_metrics(table)
            }
        if any(violations.values()):
            raise ConstraintViolationError(
                "; ".join(
                    f"{rule}: {count}" for rule, count in violations.items() if count
                )
            )


def repeated_keys(tables: dict[Table, DataFrame]) -> dict[str, int]:
    """Return the number of duplicated values for each unique key of the tables, keyed by constraint name."""
    duplicate_counts = count_duplicate_keys(tables).collect()
    return {
        f"{row.table_name}.{row.key_columns}_not_unique": row.repeated_keys
        for row in duplicate_counts
    }


def build_constraint_metrics(table: Table) -> dict[str, str]:
    """Build aggregate expressions that count not-null and maximum-length violations during a write."""
    # An existing id that exceeds the length limit must not block updates to its term.
    is_new = "outcome = 'inserted'" if table is TERMS else "true"
    metrics = {
        f"{name}_missing": f"count_if({name} IS NULL)" for name in table.required
    }
    for name, max_length in table.max_chars.items():
        metrics[f"{name}_too_long"] = (
            f"count_if({is_new} AND length({name}) > {max_length})"
        )
    return metrics
