"""Tests that parsing pages in place yields the same entries as parsing after a shuffle. All pages are synthetic."""

import pytest

from termlake.metrics import get_metric_values
from termlake.operators import feed
from termlake.schema import FEED_PAGES
from termlake.workspace import materialize
from tests.awkward import EdgeCaseDataGenerator
from tests.building import entry, make_df, make_response_body, page
from tests.comparing import bag


@pytest.mark.parametrize("limit", [0, 150])
def test_only_duplicate_page_bodies_are_shuffled(spark, monkeypatch, limit):
    long_feed = [
        page(
            n,
            make_response_body([entry(f"L:{n}", description="x" * 20_000)], n, 200),
            "long",
        )
        for n in range(210)
    ]
    pages_df = make_df(
        spark,
        FEED_PAGES,
        [
            *EdgeCaseDataGenerator(seed=1).tables()[FEED_PAGES],
            *long_feed,
            *long_feed[::50],
        ],
    )
    feeds = feed.Feeds(
        materialize(pages_df.repartition(spark.sparkContext.defaultParallelism))
    )
    shuffled_df = feeds.entries(limit)
    monkeypatch.setattr(feed, "PAGES_PARSED_IN_PLACE", range(10_000))
    in_place_df = feeds.entries(limit)
    assert bag(in_place_df) == bag(shuffled_df) and in_place_df.filter(
        "vocabulary = 'long'"
    ).count() == (limit or 200)
    shuffle_bytes, baseline_bytes = (
        sum(get_metric_values(df, "Exchange", "dataSize"))
        for df in (in_place_df, shuffled_df)
    )
    assert shuffle_bytes < baseline_bytes / 5
