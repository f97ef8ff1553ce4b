"""Micro-batch tests for streaming jobs, covering late, duplicate and out-of-order data."""

from dataclasses import replace
from hashlib import sha256

import pytest
from pyspark.errors import StreamingQueryException

from termlake.operators.reports import with_child_lists
from termlake.schema import FEED_PAGES, PARENT_DOCS, RECORDS, RUN_EVENTS, TERMS
from termlake.sources.store import Draft, Store
from termlake.sources.tables import TableReader
from termlake.streaming import deliveries, ingest, monitors
from termlake.streaming.job import StreamJob
from tests.building import (
    STORED_AT,
    at,
    entry,
    make_df,
    iri_of,
    make_parent_url,
    make_response_body,
    page,
    make_parent_doc,
    make_record,
    term,
)
from tests.comparing import bag


class StreamHarness:
    """Run a streaming job one micro-batch at a time against a landing directory and a store."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.landing = TableReader(spark, folder / "landing")
        seed_term = term(
            1, content_hash=sha256(b"label T:1|||").hexdigest(), updated_at=at(10)
        )
        self.store = Store.create(
            spark, folder / "store", {TERMS: make_df(spark, TERMS, [seed_term])}
        )

    def stream(self, table):
        self.landing.prepare(table)
        return self.landing.stream(table)

    def send(self, job: StreamJob, table, *rows):
        self.landing.land(table, make_df(self.spark, table, rows))
        job.catch_up(self.store)
        return self.store.current()


@pytest.fixture
def rig(spark, tmp_path, settings, monkeypatch):
    # Treat every batch as small relative to its tables, as it would be in a large store.
    monkeypatch.setattr("termlake.sources.store.SMALL_BATCH_SHARE", 1000)
    with settings({"spark.sql.shuffle.partitions": "2"}):
        yield StreamHarness(spark, tmp_path)


def test_batch_is_applied_exactly_once_despite_failure_before_or_after_publish(
    rig, monkeypatch
):
    def append_then_fail(draft, batch):
        draft.append(RUN_EVENTS, batch.rows)
        raise OSError("lost before publishing")

    def publish_then_fail(draft, original_publish=Draft.publish):
        original_publish(draft)
        raise OSError("lost after publishing")

    job = StreamJob(
        "copy",
        rig.stream(RUN_EVENTS),
        lambda draft, batch: draft.append(RUN_EVENTS, batch.rows),
    )
    with pytest.raises(StreamingQueryException, match="before"):
        rig.send(
            replace(job, apply=append_then_fail), RUN_EVENTS, (1, 1, "open", at(0))
        )
    assert rig.store.current().read(RUN_EVENTS).isEmpty()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="after"
    ):
        patch.setattr(Draft, "publish", publish_then_fail)
        job.catch_up(rig.store)
    snapshot = rig.send(job, RUN_EVENTS, (2, 1, "close", at(1)))
    assert bag(snapshot.read(RUN_EVENTS).select("event_id")) == bag([(1,), (2,)])


def test_out_of_order_pages_produce_same_catalog(spark, rig):
    job = ingest.page_ingest(
        rig.store,
        make_df(spark, PARENT_DOCS, [make_parent_doc("T:2", "T:3")]),
        rig.stream(FEED_PAGES),
    )

    def collect_terms(snapshot):
        return bag(
            with_child_lists(snapshot.catalog()).select(
                "term_id", "label", "synonyms", "parents"
            )
        )

    # The truncated response body is synthetic test data.
    later_pages = [
        page(
            5,
            make_response_body(
                [entry("T:1", label="edited"), entry("T:2", label="last"), entry(" ")]
            ),
        ),
        page(6, "{"),
    ]
    assert collect_terms(rig.send(job, FEED_PAGES, *later_pages)) == bag(
        [("T:1", "edited", [], []), ("T:2", "last", [], [])]
    )
    earlier_page = page(
        0, make_response_body([entry("T:2", synonyms=["early"]), entry("T:3")])
    )
    final_snapshot = rig.send(
        job,
        FEED_PAGES,
        earlier_page,
        page(9, make_response_body([entry("T:1")])),
        *later_pages,
    )
    assert collect_terms(final_snapshot) == bag(
        [
            ("T:1", "edited", [], []),
            ("T:2", "last", ["early"], ["T:3"]),
            ("T:3", "label T:3", [], []),
        ]
    )
    assert bag(final_snapshot.read(ingest.UNREADABLE_PAGES)) == bag([("t", 6, 1, "{")])
    rejected_df = final_snapshot.read(ingest.REJECTED_ENTRIES)
    assert bag(rejected_df.select("page_no", "pos", "missing_fields")) == bag(
        [(5, 2, "obo_id")]
    )


def test_edge_is_created_whether_parent_doc_arrives_before_or_after_page(rig):
    def make_job() -> StreamJob:
        return ingest.page_ingest(
            rig.store, rig.stream(PARENT_DOCS), rig.stream(FEED_PAGES)
        )

    def collect_parents(snapshot):
        return bag(
            with_child_lists(snapshot.catalog())
            .filter("size(parents) > 0")
            .select("term_id", "parents")
        )

    rig.send(
        make_job(),
        PARENT_DOCS,
        make_parent_doc("T:3", "T:2"),
        make_parent_doc("T:2", status=503),
    )
    assert collect_parents(
        rig.send(
            make_job(),
            FEED_PAGES,
            page(0, make_response_body([entry("T:2"), entry("T:3")])),
        )
    ) == bag([("T:3", ["T:2"])])
    assert bag(rig.store.current().read(ingest.PENDING_LINKS).select("url")) == bag(
        [(make_parent_url("T:2"),)]
    )
    final_snapshot = rig.send(
        make_job(), PARENT_DOCS, make_parent_doc("T:2", "T:1", attempt=2)
    )
    assert collect_parents(final_snapshot) == bag([("T:2", ["T:1"]), ("T:3", ["T:2"])])
    assert final_snapshot.read(ingest.PENDING_LINKS).isEmpty()


def test_late_record_updates_only_created_at(rig):
    job = deliveries.terms_upsert(rig.stream(RECORDS))

    def collect_terms(snapshot):
        return bag(
            snapshot.read(TERMS).select("term_id", "label", "created_at", "updated_at")
        )

    first_snapshot = rig.send(
        job,
        RECORDS,
        make_record(5, "T:1", 9, label="too old"),
        make_record(6, "T:2", 20, label="newest"),
        make_record(7, ""),
    )
    assert collect_terms(first_snapshot) == bag(
        [("T:1", "label T:1", STORED_AT, at(10)), ("T:2", "newest", at(20), at(20))]
    )
    second_snapshot = rig.send(
        job,
        RECORDS,
        make_record(1, "T:1", 10, label="in time"),
        make_record(2, "T:2", 20),
        make_record(9, "T:2", 3),
    )
    assert collect_terms(second_snapshot) == bag(
        [("T:1", "in time", STORED_AT, at(10)), ("T:2", "newest", at(3), at(20))]
    )
    assert bag(second_snapshot.read(TERMS).select("term_id", "id")) == bag(
        first_snapshot.read(TERMS).select("term_id", "id")
    )
    assert bag(
        second_snapshot.read(deliveries.REJECTED_RECORDS).select("record_id")
    ) == bag([(7,)])


def test_pending_edge_is_resolved_then_updated_by_better_match(rig):
    job = deliveries.pending_edges(rig.store.current().read(TERMS), rig.stream(RECORDS))

    def send_and_get_edge_states(*records):
        return bag(
            rig.send(job, RECORDS, *records)
            .read(deliveries.DELIVERED_EDGES)
            .select("edge_state", "parent_term_id")
        )

    assert send_and_get_edge_states(
        make_record(1, "T:2", parent_refs=[iri_of("T:1"), "late"])
    ) == bag([("stored", "T:1"), ("pending", None)])
    assert send_and_get_edge_states(make_record(2, "T:9", iri="late")) == bag(
        [("stored", "T:1"), ("delivered", "T:9")]
    )
    assert send_and_get_edge_states(
        make_record(3, "T:8", iri="late"), make_record(4, "T:0", iri=iri_of("T:1"))
    ) == bag([("stored", "T:1"), ("delivered", "T:8")])


def test_feed_progress_advances_when_page_gap_is_filled(rig):
    job = monitors.feed_progress(rig.stream(FEED_PAGES))
    one_entry_body = make_response_body([{}])
    two_entry_body = make_response_body([{}, {}])
    first_snapshot = rig.send(
        job,
        FEED_PAGES,
        page(0, one_entry_body, attempt=2),
        page(1, None, status=500),
        page(2, "{}"),
    )
    assert bag(first_snapshot.read(monitors.FEED_PROGRESS)) == bag(
        [("t", 1, 1, 1, at(2))]
    )
    second_snapshot = rig.send(
        job, FEED_PAGES, page(0, two_entry_body), page(1, one_entry_body, attempt=2)
    )
    assert bag(second_snapshot.read(monitors.FEED_PROGRESS)) == bag(
        [("t", 3, 3, 0, at(2))]
    )


def test_feed_progress_spans_blocks_and_rewrites_only_affected_blocks(rig, monkeypatch):
    monkeypatch.setattr(monitors, "BLOCK_PAGES", 3)
    job = monitors.feed_progress(rig.stream(FEED_PAGES))

    def send_and_get_progress(*page_numbers, entry_count=1, attempt=2):
        pages = (
            page(page_no, make_response_body([{}] * entry_count), attempt=attempt)
            for page_no in page_numbers
        )
        return (
            rig.send(job, FEED_PAGES, *pages).read(monitors.FEED_PROGRESS).first()[1:4]
        )

    def get_block_files():
        return set(rig.store.current().read(monitors.PAGE_BLOCKS).inputFiles())

    assert send_and_get_progress(0, 1, 2, 6, 7, 8, 9, 11) == (3, 3, 5)
    assert send_and_get_progress(3, 4, 5, 0, entry_count=10, attempt=3) == (10, 37, 1)
    files_before = get_block_files()
    assert send_and_get_progress(7, entry_count=100, attempt=1) == (10, 136, 1)
    assert bag(
        rig.spark.read.parquet(*get_block_files() - files_before).select("first_page")
    ) == bag([(6,)])


def test_fetch_health_counts_late_requests_and_ignores_late_duplicates(rig):
    job = monitors.fetch_health(rig.stream(FEED_PAGES), rig.stream(PARENT_DOCS))
    rig.send(job, FEED_PAGES, page(0, "{}"), page(100_000, "{}"))
    snapshot = rig.send(
        job, FEED_PAGES, page(0, "{}"), page(9, None, status=429, elapsed_ms=20)
    )
    windows_df = snapshot.read(monitors.FETCH_HEALTH)
    assert bag(windows_df) == bag(
        [
            ("page", at(0), 2, 1, 1, 0, 0, 0, 15.0),
            ("page", at(100_000), 1, 1, 0, 0, 0, 0, 10.0),
        ]
    )


def test_overdue_flags_use_event_time_and_are_retracted_by_on_time_close(rig):
    job = monitors.overdue_runs(rig.stream(RUN_EVENTS))

    def send_and_get_overdue_runs(*events):
        return bag(
            rig.send(job, RUN_EVENTS, *events)
            .read(monitors.OVERDUE_RUNS)
            .select("execution_id", "run_state")
        )

    assert send_and_get_overdue_runs(
        (1, 1, "open", at(0)), (2, 2, "open", at(0)), (3, 3, "close", at(60))
    ) == bag([])
    assert send_and_get_overdue_runs((4, 2, "close", at(61))) == bag(
        [(1, "never_closed"), (2, "closed_late")]
    )
    assert send_and_get_overdue_runs((5, 1, "close", at(60))) == bag(
        [(2, "closed_late")]
    )
