"""Test approximate aggregations against exact values."""

from collections import defaultdict
from random import Random

from termlake.operators import estimates
from termlake.schema import EDGES, FEED_PAGES, PARENT_DOCS, TERMS, XREFS
from tests.building import at, make_df, page, make_parent_doc


def test_distinct_counts_per_vocabulary_and_overall(spark):
    terms_df = spark.range(200_001).selectExpr(
        "id",
        "if(id = 200000, 'lone', if(id % 2 = 0, 'A:', 'B:') || id) AS term_id",
        "string(id DIV 2) AS label",
    )
    # Half of the synonyms are orphans, and the only synonym in vocabulary 'a' is the empty string.
    synonyms_df = (
        spark.range(100_000, 300_000)
        .filter("id <> 200000")
        .selectExpr("id AS term_id", "if(id % 2 = 0, '', string(id)) AS synonym")
    )
    xrefs_df = make_df(spark, XREFS, [(1, 0, "D1"), (2, 1, "D1"), (3, -1, "D2")])
    rows = estimates.estimate_distinct_counts(terms_df, synonyms_df, xrefs_df).collect()
    expected = {
        ("a", False, 100_000): (100_000, 1, 1),
        ("b", False, 100_000): (100_000, 50_000, 1),
        ("lone", False, 1): (1, 0, 0),
        ("*", True, 200_001): (100_001, 50_001, 1),
    }
    assert {row[:3] for row in rows} == expected.keys()
    for row in rows:
        assert all(
            abs(estimate - exact) <= 0.05 * exact
            for estimate, exact in zip(row[3:], expected[row[:3]])
        )


def test_approximate_percentiles_are_within_rank_tolerance(spark):
    rng = Random(0)
    pages = [
        page(n, None, fetched_at=at(n % 100), elapsed_ms=int(rng.expovariate(1e-4)))
        for n in range(30_000)
    ]
    parents = [
        make_parent_doc("T:1", elapsed_ms=7),
        make_parent_doc("T:2", elapsed_ms=None, fetched_at=at(600)),
    ]
    requests_df = estimates.build_request_log(
        make_df(spark, FEED_PAGES, pages + pages[:999]),
        make_df(spark, PARENT_DOCS, parents),
    )
    latencies_by_group = defaultdict(list, {("parent", at(0)): [7]})
    for row in pages:
        latencies_by_group["page", row["fetched_at"].replace(minute=0)].append(
            row["elapsed_ms"]
        )

    rows = estimates.compute_hourly_latency(requests_df).collect()
    assert {row[:2] for row in rows} == latencies_by_group.keys()
    for row in rows:
        latencies = sorted(latencies_by_group[row[:2]])
        assert (row.requests, row.max_ms) == (len(latencies), latencies[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:6]):
            ranks = (
                n + 1 for n, latency in enumerate(latencies) if latency == estimate
            )
            assert any(
                abs(rank - quantile * len(latencies)) <= 0.005 * len(latencies) + 1
                for rank in ranks
            )
