"""Test merging duplicate terms against hand-computed expected rows."""

import pytest

from termlake import cli
from termlake.plans import duplicates
from termlake.schema import EDGES, SYNONYMS, TERMS, XREFS
from termlake.sources.store import Store
from tests.building import make_df, term
from tests.comparing import bag

PAIRS_DDL = "term_id string, kept_term_id string"


def stored(spark, path, tables, **options) -> Store:
    return Store.create(
        spark,
        path,
        {table: make_df(spark, table, rows) for table, rows in tables.items()},
        **options
    )


def test_merge_reassigns_child_rows_to_surviving_term_without_duplicates(
    spark, tmp_path
):
    tables = {
        TERMS: map(term, range(1, 6)),
        SYNONYMS: [
            (1, 2, "held", "broad"),
            (2, 1, "held", None),
            (3, 3, "new", "exact"),
            (4, 2, "new", None),
        ],
        EDGES: [
            (n, *edge, "is_a")
            for n, edge in enumerate(
                [(2, 1), (3, 2), (4, 2), (4, 3), (3, 5), (2, 99), (5, 5)]
            )
        ],
        XREFS: [(1, 3, "D1", None), (2, 4, "D1", "MSH")],
    }
    store = stored(spark, tmp_path, tables)
    report_df = duplicates.merge_terms(
        store.draft(),
        make_df(spark, PAIRS_DDL, [("T:2", "T:1"), *[("T:3", "T:1")] * 2]),
    )
    after = store.current()
    assert sorted(row.id for row in after.read(TERMS).collect()) == [1, 4, 5]
    assert bag(after.read(SYNONYMS)) == bag(
        [(2, 1, "held", None), (3, 1, "new", "exact")]
    )
    assert bag(after.read(EDGES).drop("relationship_type")) == bag(
        [(2, 4, 1), (4, 1, 5), (5, 1, 99), (6, 5, 5)]
    )
    assert bag(after.read(XREFS)) == bag([(1, 1, "D1", None), (2, 4, "D1", "MSH")])
    assert bag(report_df.groupBy("action").count()) == bag(
        [("moved", 5), ("deleted", 7)]
    )


def test_invalid_or_ambiguous_pairs_abort_entire_merge(spark, tmp_path):
    store = stored(spark, tmp_path, {TERMS: map(term, range(1, 8))})
    chain = [("T:1", "T:2"), ("T:2", "T:3")]
    conflicting = [("T:4", "T:3"), ("T:4", "T:5")]
    self_pair = ("T:6", "T:6")
    pairs_df = make_df(
        spark,
        PAIRS_DDL,
        [*chain, *conflicting, self_pair, ("T:7", "T:absent"), (None, "T:3")],
    )
    with pytest.raises(
        ValueError, match="2 terms are not stored, and 3 have no one fate"
    ):
        duplicates.merge_terms(store.draft(), pairs_df)
    assert store.current().version == 1


def test_merge_command_rewrites_only_buckets_with_deleted_rows(spark, tmp_path):
    tables = {
        TERMS: map(term, range(1200)),
        EDGES: [(n, n, n - 1) for n in range(1, 1200)],
    }
    store = stored(spark, tmp_path / "store", tables, rows_per_bucket=100)
    pairs_path = str(tmp_path / "pairs")
    make_df(spark, PAIRS_DDL, [("T:500", "T:499")]).write.parquet(pairs_path)
    assert (
        cli.main(
            ["merge", pairs_path, "--store", store.folder.path], environ={}, spark=spark
        )
        == 0
    )
    before, after = store.at(1), store.current()
    for table, deleted_count in {TERMS: 1, EDGES: 2}.items():
        assert (
            0
            < len(
                set(before.read(table).inputFiles())
                - set(after.read(table).inputFiles())
            )
            <= deleted_count
        )
    chain = [n for n in range(1200) if n != 500]
    assert bag(after.read(EDGES).select("parent_id", "child_id")) == bag(
        zip(chain, chain[1:])
    )
