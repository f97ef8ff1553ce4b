"""Tests for feed pagination. Failed and truncated responses are synthetic."""

import json

import pytest

from termlake.operators import feed
from termlake.operators.feed import Feeds
from termlake.operators.parents import resolve_parent_documents
from termlake.schema import FEED_PAGES
from tests.building import entry, make_df, make_response_body, page
from tests.comparing import bag


def make_full_page(
    vocabulary: str, page_no: int, total_pages: int | None = None, **overrides
) -> dict:
    entries = [entry(f"{vocabulary}:{page_no}.{pos}") for pos in range(2)]
    return page(
        page_no,
        make_response_body(entries, page_no, total_pages),
        vocabulary,
        **overrides,
    )


@pytest.fixture(scope="module")
def feeds(spark) -> Feeds:
    rows = [
        *(make_full_page("whole", n, 2) for n in range(2)),
        *(make_full_page("overrun", n, 2) for n in range(3)),
        *(make_full_page("gap", n, 4) for n in (0, 2)),
        make_full_page("headless", 1),
        make_full_page("closed", 0),
        page(1, "{}", "closed"),
        make_full_page("hollow", 0),
        page(1, make_response_body([]), "hollow"),
        make_full_page("hollow", 2),
        make_full_page("broken", 0, 2),
        page(1, make_response_body([entry("X:1")])[:60], "broken"),
        page(1, None, "broken", attempt=2, status=503),
        page(0, None, "retried", status=500),
        *[make_full_page("retried", 0, 1, attempt=2)] * 2,
        page(0, make_response_body([entry("X:2")], 0, 1), "retried", attempt=3),
    ]
    return Feeds(make_df(spark, FEED_PAGES, rows))


def test_audit_reports_pages_read_and_end_reason(feeds):
    assert bag(
        feeds.audit().select(
            "vocabulary", "pages_read", "end_reason", "entries_unread", "complete"
        )
    ) == bag(
        [
            ("whole", 2, "last_page", 0, True),
            ("overrun", 2, "last_page", 2, False),
            ("gap", 1, "absent", 2, False),
            ("headless", 0, "absent", 2, False),
            ("closed", 1, "empty", 0, True),
            ("hollow", 1, "empty", 2, False),
            ("broken", 1, "failed", 0, False),
            ("retried", 1, "last_page", 0, True),
        ]
    )


def test_pages_are_deduplicated_to_earliest_successful_attempt(feeds):
    entries = feeds.entries().filter("vocabulary = 'retried'")
    assert bag(entries.select("entry_no", "obo_id")) == bag(
        [(1, "retried:0.0"), (2, "retried:0.1")]
    )


def test_pages_to_refetch(feeds):
    assert bag(feeds.pages_to_refetch()) == bag(
        [
            ("gap", 1, "absent", 0, None),
            ("gap", 3, "absent", 0, None),
            ("headless", 0, "absent", 0, None),
            ("headless", 2, "absent", 0, None),
            ("hollow", 1, "empty", 1, 200),
            ("hollow", 3, "absent", 0, None),
            ("broken", 1, "failed", 2, 503),
        ]
    )


@pytest.mark.parametrize("limit, expected", [(0, 20), (3, 3), (14, 14), (99, 20)])
def test_entries_are_numbered_across_blocks(spark, monkeypatch, limit, expected):
    monkeypatch.setattr(feed, "BLOCK_PAGES", 3)
    entries = Feeds(
        make_df(spark, FEED_PAGES, [make_full_page("v", n) for n in range(10)])
    ).entries(limit)
    assert bag(entries.select("entry_no", "obo_id")) == bag(
        (n + 1, f"v:{n // 2}.{n % 2}") for n in range(expected)
    )


def test_pages_to_refetch_lists_all_missing_pages_for_large_total(spark):
    missing_df = Feeds(
        make_df(spark, FEED_PAGES, [make_full_page("v", 0, 100_000)])
    ).pages_to_refetch()
    assert missing_df.selectExpr(
        "count(DISTINCT page_no)", "count(*)", "min(page_no)"
    ).first() == (99_999, 99_999, 1)


def test_schema_drift_is_reported_without_failing_page(spark):
    drifted_entry = entry(
        "A:1", synonyms="not a list", description=7, label=True, obo_xref=None
    )
    pages_df = make_df(
        spark,
        FEED_PAGES,
        [page(0, json.dumps({"_embedded": {"terms": [drifted_entry, entry("A:2")]}}))],
    )
    type_counts = {
        (row.field_path, row.json_type): row.entry_count
        for row in feed.profile_field_types(pages_df).collect()
    }
    expected_types = [
        ("synonyms", "string"),
        ("synonyms", "missing"),
        ("description", "number"),
        ("label", "boolean"),
        ("obo_xref", "null"),
    ]
    assert [type_counts[field_type] for field_type in expected_types] == [1] * len(
        expected_types
    )
    assert bag(Feeds(pages_df).entries().select("obo_id")) == bag([("A:1",), ("A:2",)])


@pytest.mark.parametrize("tail", ['],"x":[1', '],"closed":true} <html>'])
def test_valid_retry_is_preferred_over_body_with_trailing_data(spark, tail):
    # The malformed bodies are synthetic.
    bodies = [
        make_response_body([{"iri": "early"}]) + tail,
        make_response_body([{"iri": "late"}]),
    ]
    pages_df = make_df(
        spark,
        FEED_PAGES,
        [page(0, bodies[0]), page(1, bodies[0]), page(1, bodies[1], attempt=2)],
    )
    assert bag(
        feed.compute_page_states(pages_df).select("page_state", "used_attempt")
    ) == bag([("failed", None), ("ok", 2)])
    documents = resolve_parent_documents(
        pages_df.withColumn("url", pages_df.page_no.cast("string"))
    )
    assert bag(documents.select("url", "parent_refs")) == bag(
        [("0", None), ("1", ["late"])]
    )
