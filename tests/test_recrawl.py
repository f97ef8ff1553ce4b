"""Compare the recrawl load, which skips previously loaded pages, with the standard incremental load."""

import shutil

import pytest

from termlake import cli, workspace
from termlake.metrics import get_metric_values
from termlake.operators import narrowing
from termlake.operators.reports import with_child_lists
from termlake.plans.load import load
from termlake.plans.recrawl import SKIPPED_PAGES, load_recrawl
from termlake.schema import COUNTER_COLUMNS, FEED_PAGES, PARENT_DOCS, TERMS
from termlake.sources.store import Store
from termlake.sources.tables import TableReader
from termlake.workspace import run_concurrently, save_scratch
from tests.building import (
    at,
    entry,
    make_response_body,
    page,
    make_parent_doc,
    write_tables,
)
from tests.comparing import bag


def make_two_entry_page(page_no: int, vocabulary: str = "t", **overrides) -> dict:
    first_id, second_id = (f"{vocabulary}:{page_no}{suffix}" for suffix in "ab")
    return page(
        page_no,
        make_response_body(
            [entry(first_id), entry(second_id, **overrides)], page_no, 8
        ),
        vocabulary,
    )


def test_recrawl_matches_incremental_load_catalog_counters_and_reports(spark, tmp_path):
    first_pages = {
        (name, n): make_two_entry_page(n, name) for name in "tu" for n in range(8)
    } | {("t", 2): make_two_entry_page(2, label=" ")}
    # The truncated response body is synthetic.
    second_pages = first_pages | {
        ("t", 1): make_two_entry_page(1, label="edited", synonyms=["new"]),
        ("t", 4): first_pages["t", 4] | {"attempt": 2},
        ("t", 5): first_pages["t", 5] | {"attempt": 2},
        "refused": page(4, None, status=429),
        "cut off": page(5, '{"_embe'),
        "overruled": make_two_entry_page(6, label="too late") | {"attempt": 2},
        "copy": first_pages["t", 0],
        "behind the last": make_two_entry_page(8),
        ("u", 2): page(2, None, "u", status=500),
        ("u", 4): make_two_entry_page(4, "u", label="behind the gap"),
    }
    crawl_dirs = [
        write_tables(
            tmp_path / name,
            {
                FEED_PAGES: pages.values(),
                PARENT_DOCS: [make_parent_doc("t:1b", parent)],
            },
        )
        for name, pages, parent in (
            ("first", first_pages, "t:0a"),
            ("second", second_pages, "t:7a"),
        )
    ]
    store = Store(spark, tmp_path / "store")
    landing = TableReader(spark, crawl_dirs[1])
    assert (
        cli.main(
            ["reload", "--landing", crawl_dirs[0], "--store", store.folder.path],
            {},
            spark,
        )
        == 0
    )
    draft = store.draft()
    draft.delete(TERMS, save_scratch(draft.read(TERMS).filter("term_id = 't:3a'")))
    draft.publish()
    baseline_store = Store(
        spark, shutil.copytree(tmp_path / "store", tmp_path / "twin")
    )

    recrawl_result, baseline_result = run_concurrently(
        spark,
        lambda: load_recrawl(store, landing, at(9)),
        lambda: load(baseline_store, landing, "incremental", run_time=at(9)),
    )
    skipped_df = spark.read.parquet(recrawl_result.reports / SKIPPED_PAGES).filter(
        "vocabulary = 't'"
    )
    assert bag(skipped_df.select("page_no", "attempt")) == bag(
        [(0, 1), (4, 2), (6, 1), (7, 1)]
    )
    for result in (recrawl_result, baseline_result):
        assert [getattr(result.run, name) for name in COUNTER_COLUMNS] == [20, 1, 1, 18]
    assert bag(with_child_lists(recrawl_result.published.catalog())) == bag(
        with_child_lists(baseline_result.published.catalog())
    )
    for name in ("feed_audit", "rejected_entries"):
        assert bag(spark.read.parquet(recrawl_result.reports / name)) == bag(
            spark.read.parquet(baseline_result.reports / name)
        )


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_materialize_candidate_rows_does_not_shuffle_unmatched_rows(
    spark, monkeypatch, broadcast_limit
):
    def spy_write_observed(
        df, write, original_write_observed=workspace.write_observed, **metrics
    ):
        df.collect()
        shuffle_counts.extend(
            get_metric_values(df, "Exchange", "shuffleRecordsWritten")
        )
        return original_write_observed(df, write, **metrics)

    source_df = save_scratch(
        spark.range(20_000).selectExpr("id % 7 AS a", "id DIV 7 AS b", "id")
    ).rows
    shuffle_counts = []
    monkeypatch.setattr(narrowing, "MAX_BROADCAST_ROWS", broadcast_limit)
    monkeypatch.setattr(workspace, "write_observed", spy_write_observed)
    expected_df = source_df.filter("id % 100 = 0")
    assert bag(
        narrowing.materialize_candidate_rows(source_df, expected_df.select("a", "b"))
    ) == bag(expected_df)
    assert sum(shuffle_counts) < 1000
