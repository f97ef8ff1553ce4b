"""Tests for the streaming load: out-of-order page arrival and catalog updates per micro-batch."""

import time
from datetime import timedelta
from itertools import batched, count
from unittest.mock import Mock, patch

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Row

from termlake.operators.reports import with_child_lists
from termlake.schema import FEED_PAGES, PARENT_DOCS, TERMS, XREFS
from termlake.sources.store import Store
from termlake.sources.tables import TableReader
from termlake.streaming import feed_ends, ingest
from termlake.streaming.feed_load import FeedLoad
from tests.building import (
    entry,
    make_df,
    iri_of,
    make_parent_url,
    make_response_body,
    page,
    make_parent_doc,
    term,
)
from tests.comparing import bag

OUTCOMES = st.sampled_from(["ok"] * 6 + ["failed", "failed", "empty", "last_page"])
REQUESTS = st.dictionaries(
    st.tuples(st.integers(0, 6), st.integers(1, 3)), OUTCOMES, min_size=8
)


def paginate_sequentially(requests: dict[tuple[int, int], str]) -> tuple[list, str]:
    pages_read = []
    for page_no in count():
        attempts = sorted(
            (key, outcome) for key, outcome in requests.items() if key[0] == page_no
        )
        key, outcome = next(
            (attempt for attempt in attempts if attempt[1] != "failed"),
            (None, "failed"),
        )
        pages_read += [key] * (outcome in ("ok", "last_page"))
        if outcome != "ok":
            return pages_read, outcome if attempts else "absent"


@given(REQUESTS, st.randoms(), st.integers(1, 9))
def test_emitted_pages_match_sequential_pagination_for_any_arrival_order(
    requests, rng, batch_size
):
    cursor_history = [None]
    blocks = {}
    handle = Mock(listTimers=list)
    handle.getValueState.return_value = Mock(
        get=lambda: cursor_history[-1], update=cursor_history.append
    )
    handle.getMapState.return_value = Mock(
        getValue=blocks.get,
        updateValue=blocks.__setitem__,
        removeKey=lambda key: blocks.pop(key, None),
        clear=blocks.clear,
    )
    processor = feed_ends._FeedProcessor(None)
    timer_values = Mock(getCurrentProcessingTimeInMs=int)
    processor.init(handle)
    rows = [
        Row(page_no=page_no, attempt=attempt, outcome=outcome)
        for (page_no, attempt), outcome in requests.items()
    ]
    batches = [
        *batched(rng.sample(2 * rows, 2 * len(rows)), batch_size),
        [Row(page_no=None)],
        rows,
    ]
    with patch.object(feed_ends, "BLOCK_PAGES", 2):
        events = [
            event
            for batch in batches
            for event in processor.handleInputRows(("t",), iter(batch), timer_values)
        ]

    expected_pages, end_reason = paginate_sequentially(requests)
    assert [
        (event.page_no, event.attempt) for event in events if event.attempt
    ] == expected_pages
    assert [
        (event.pages_read, event.end_reason) for event in events if event.end_reason
    ] == [(len(expected_pages), end_reason)]
    assert not blocks


def mesh(mesh_id: str) -> dict:
    return {"annotation": {"database_cross_reference": [f"MSH:{mesh_id}"]}}


def get_feeds_with_state(store: Store, state_var_name: str) -> list[str]:
    """Return the feeds that have rows in the given streaming state variable."""
    state_df = store.spark.read.format("statestore").load(
        store.folder / "checkpoints/feed_load", stateVarName=state_var_name
    )
    return sorted(row.key.vocabulary for row in state_df.collect())


def test_late_pages_fill_gaps_supersede_retries_and_update_catalog(
    spark, tmp_path, settings
):
    initial_tables = {
        TERMS: make_df(spark, TERMS, [term(1)]),
        XREFS: make_df(spark, XREFS, [(1, 1, "D0")]),
    }
    store = Store.create(spark, tmp_path / "store", initial_tables)
    landing = TableReader(spark, tmp_path / "landing")
    documents = [
        make_parent_doc("T:2", "T:1"),
        make_parent_doc("T:3", "T:1"),
        make_parent_doc("other", "T:3"),
    ]
    feed_load = FeedLoad(store, make_df(spark, PARENT_DOCS, documents))

    def read_catalog():
        return bag(
            with_child_lists(store.current().catalog()).select(
                "term_id", "synonyms", "parents", "mesh_ids"
            )
        )

    # The truncated body is synthetic.
    early_pages = [
        page(
            0,
            make_response_body(
                [
                    entry("T:2", synonyms=["a"], **mesh("D1")),
                    entry("T:3"),
                    entry("T:8", label=""),
                ]
            ),
        ),
        page(1, make_response_body([entry("T:9")]), attempt=2),
        page(2, make_response_body([entry("T:9"), entry("T:7", label="")])),
        page(0, '{"_embe', "u"),
        page(0, make_response_body([entry("U:1")]), "u", attempt=3),
    ]
    relinked_entry = entry(
        "T:2",
        synonyms=["b"],
        _links={"parents": make_parent_url("other")},
        **mesh("D2"),
    )
    late_page = page(
        1,
        make_response_body(
            [
                relinked_entry,
                entry("T:1", iri="moved", **mesh("D3")),
                entry("T:4", iri=iri_of("T:1")),
            ],
            1,
            2,
        ),
    )
    with settings({"spark.sql.shuffle.partitions": "2"}):
        landing.land(FEED_PAGES, make_df(spark, FEED_PAGES, early_pages))
        feed_load.job(landing.stream(FEED_PAGES)).catch_up(store)
        assert read_catalog() == bag(
            [
                ("T:1", [], [], ["D0"]),
                ("T:2", ["a"], ["T:1"], ["D1"]),
                ("T:3", [], ["T:1"], []),
            ]
        )
        assert store.current().size(feed_load.waiting) == 4 and get_feeds_with_state(
            store, "waiting"
        ) == ["t", "u"]

        landing.land(FEED_PAGES, make_df(spark, FEED_PAGES, [late_page, *early_pages]))
        published = feed_load.finish(landing.stream(FEED_PAGES))
    assert read_catalog() == bag(
        [
            ("T:1", [], [], ["D0", "D3"]),
            ("T:2", ["a", "b"], ["T:3"], ["D2"]),
            ("T:3", [], ["T:4"], []),
            ("T:4", [], [], []),
            ("U:1", [], [], []),
        ]
    )
    assert bag(published.read(feed_load.feeds)) == bag(
        [("t", 2, "last_page"), ("u", 1, "absent")]
    )
    assert bag(published.read(ingest.REJECTED_ENTRIES).select("term_id")) == bag(
        [("T:8",)]
    )
    assert bag(published.read(ingest.UNREADABLE_PAGES)) == bag([("u", 0, 1, '{"_embe')])
    assert (
        published.size(feed_load.waiting) == 0
        and get_feeds_with_state(store, "waiting") == []
    )


def test_timers_close_idle_feed_then_evict_its_state(
    spark, tmp_path, settings, monkeypatch
):
    monkeypatch.setattr(feed_ends, "CLOSED_FEED_MEMORY", timedelta(milliseconds=1))
    landing = TableReader(spark, tmp_path / "landing")
    landing.land(
        FEED_PAGES,
        make_df(
            spark,
            FEED_PAGES,
            [page(n, make_response_body([entry("T:1")]), attempt=2) for n in (0, 2)],
        ),
    )
    pages_df = landing.stream(FEED_PAGES)
    events_df = feed_ends.read_feeds(
        pages_df, pages_df.filter("page_no < 0"), silence=timedelta(milliseconds=1)
    )
    with settings({"spark.sql.shuffle.partitions": "1"}):
        query = events_df.writeStream.start(
            format="memory", queryName="steps", checkpointLocation=tmp_path / "state"
        )
    try:
        while query.isActive and len(query.recentProgress) < 3:
            time.sleep(0.2)
    finally:
        query.stop()
    assert bag(spark.table("steps").drop("vocabulary")) == bag(
        [(None, None, 0, None), (0, 2, None, None), (None, None, 1, "absent")]
    )
    assert [
        progress.stateOperators[0].numRowsTotal for progress in query.recentProgress[:3]
    ] == [2, 1, 0]
