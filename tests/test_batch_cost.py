"""Test how many rows a small batch scans in a large store, using executed plan metrics."""

import shutil

import pytest

from termlake import workspace
from termlake.metrics import get_metric_values
from termlake.operators.reports import with_child_lists
from termlake.schema import EDGES, FEED_PAGES, PARENT_DOCS, RECORDS, TERMS, Table
from termlake.sources.buckets import ROWS_PER_PAGE
from termlake.sources.store import Store
from termlake.sources.tables import TableReader
from termlake.streaming import deliveries, ingest
from termlake.streaming.feed_load import FeedLoad
from tests.building import (
    entry,
    make_df,
    iri_of,
    make_response_body,
    page,
    make_parent_doc,
    make_record,
    term,
)
from tests.comparing import bag

SIZE, BUCKETS = 8_000, 32


@pytest.fixture(scope="module")
def original(spark, tmp_path_factory) -> str:
    tables = {
        TERMS: map(term, range(SIZE)),
        EDGES: [(n, n, n // 2) for n in range(1, SIZE)],
    }
    dfs = {table: make_df(spark, table, rows) for table, rows in tables.items()}
    return Store.create(
        spark, tmp_path_factory.mktemp("store"), dfs, SIZE // BUCKETS
    ).folder.path


@pytest.fixture
def store(spark, original, tmp_path) -> Store:
    return Store(spark, shutil.copytree(original, tmp_path / "store"))


@pytest.fixture
def rows_read_by_second_batch(spark, store, tmp_path, monkeypatch):
    """Return a function that runs a job with the last row in a second batch and counts the rows that batch scans."""

    def run(make_job, table: Table, *input_rows: dict) -> int:
        def spy_write(df, write, write_observed=workspace.write_observed, **metrics):
            if df.sparkSession is spark:
                df.collect()
                scan_row_counts.extend(
                    get_metric_values(df, "Scan parquet", "numOutputRows")
                )
            return write_observed(df, write, **metrics)

        landing = TableReader(spark, tmp_path / "landing")
        scan_row_counts = []
        landing.land(table, make_df(spark, table, input_rows[:-1]))
        job = make_job(landing.stream(table))
        job.catch_up(store)
        landing.land(table, make_df(spark, table, input_rows[-1:]))
        monkeypatch.setattr(workspace, "write_observed", spy_write)
        job.catch_up(store)
        return sum(scan_row_counts)

    return run


def test_page_ingest_scans_few_buckets(spark, store, rows_read_by_second_batch):
    docs_df = make_df(
        spark,
        PARENT_DOCS,
        [make_parent_doc(f"T:{n}", f"T:{n + 4000}") for n in range(SIZE // 2)],
    )
    pages = (
        page(n, make_response_body([entry(f"T:{n}", label="edited")]))
        for n in (10, 3000)
    )
    rows_read = rows_read_by_second_batch(
        lambda stream: ingest.page_ingest(store, docs_df, stream), FEED_PAGES, *pages
    )
    edited_df = (
        with_child_lists(store.current().catalog())
        .filter("label = 'edited'")
        .select("term_id", "parents")
    )
    assert bag(edited_df) == bag(
        [("T:10", ["T:4010", "T:5"]), ("T:3000", ["T:1500", "T:7000"])]
    )
    assert 0 < rows_read < 10 * SIZE / BUCKETS


def test_released_page_does_not_scan_earlier_links_or_buffered_entries(
    spark, store, settings, rows_read_by_second_batch
):
    def make_update_page(page_no: int, ids: range) -> dict:
        return page(
            page_no, make_response_body([entry(f"T:{n}", label="edited") for n in ids])
        )

    # The last page to arrive updates the parent term of every entry on the first page.
    docs = [
        *(make_parent_doc(f"T:{n}", "T:7000") for n in range(4000)),
        make_parent_doc("T:7000", "T:9"),
    ]
    feed_load = FeedLoad(store, make_df(spark, PARENT_DOCS, docs))
    pages = (
        make_update_page(0, range(4000)),
        make_update_page(3, range(4000, 7000)),
        make_update_page(1, range(7000, 7001)),
    )
    with settings({"spark.sql.shuffle.partitions": "2"}):
        rows_read = rows_read_by_second_batch(feed_load.job, FEED_PAGES, *pages)
    edges_df = store.current().read(EDGES)
    assert bag(edges_df.filter("child_id = 7000").select("parent_id")) == bag(
        [(9,), (3500,)]
    )
    assert (
        edges_df.filter("parent_id = 7000").count() == 4000
        and store.current().size(feed_load.waiting) == 3000
    )
    assert 0 < rows_read < 16 * SIZE / BUCKETS


def test_record_upsert_scans_only_its_bucket(store, rows_read_by_second_batch):
    records = (make_record(n, f"T:{n}", label="edited") for n in (10, 3000))
    rows_read = rows_read_by_second_batch(deliveries.terms_upsert, RECORDS, *records)
    assert bag(
        store.current().read(TERMS).filter("label = 'edited'").select("id")
    ) == bag([(10,), (3000,)])
    assert 0 < rows_read < 2 * SIZE / BUCKETS


def test_parent_lookup_scans_only_its_iri_bucket(store, rows_read_by_second_batch):
    terms_df = store.current().read(TERMS)
    records = (
        make_record(n, f"T:{n}", parent_refs=[iri_of(f"T:{n + 1}")]) for n in (10, 3000)
    )
    rows_read = rows_read_by_second_batch(
        lambda stream: deliveries.pending_edges(terms_df, stream), RECORDS, *records
    )
    edges_df = store.current().read(deliveries.DELIVERED_EDGES).drop("parent_iri")
    assert bag(edges_df) == bag(
        [("T:10", "stored", "T:11"), ("T:3000", "stored", "T:3001")]
    )
    assert 0 < rows_read < 2 * SIZE / BUCKETS


def test_lookup_in_large_buckets_reads_one_parquet_page_per_key(spark, tmp_path):
    squares = ingest.define_state_table(
        "squares", {"n": "bigint", "square": "bigint"}, 1
    )
    squares_store = Store.create(
        spark,
        tmp_path,
        {squares: spark.range(400_000).selectExpr("id n", "id * id square")},
    )
    for keys in ([7], [7, 300_000]):
        df = squares_store.current().look_up(
            squares, make_df(spark, "n bigint", zip(keys)), len(keys), "square"
        )
        assert bag(df) == bag((n, (n * n,)) for n in keys)
        files_read, rows_read = (
            sum(get_metric_values(df, "Scan parquet", name))
            for name in ("numFiles", "numOutputRows")
        )
        assert (
            files_read <= len(keys)
            and rows_read <= files_read * len(keys) * ROWS_PER_PAGE
        )
