"""Test incrementally maintained digests against a full recomputation."""

import pytest

from termlake import cli
from termlake.operators.comparison import term_digests
from termlake.plans.digests import DIGESTS, refresh_digests
from termlake.schema import EDGES, SYNONYMS, TERMS, XREFS
from termlake.sources.store import Store
from termlake.workspace import save_scratch
from tests.building import make_df, term
from tests.comparing import bag

SIZE = 600


def test_refresh_recomputes_digests_only_for_affected_terms(spark, tmp_path):
    tables = {
        TERMS: map(term, range(SIZE)),
        SYNONYMS: [(n, n, "name") for n in range(SIZE)],
        EDGES: [*((n, n, n // 2) for n in range(SIZE)), (SIZE, 90, SIZE)],
    }
    source = Store.create(
        spark,
        tmp_path / "a",
        {table: make_df(spark, table, rows) for table, rows in tables.items()},
    )
    digest_store = Store(spark, tmp_path / "digests")
    refresh_digests(digest_store, source)

    draft = source.draft()
    draft.upsert(TERMS, make_df(spark, TERMS, [term(1, label="edited"), term(SIZE)]))
    draft.delete(TERMS, save_scratch(make_df(spark, "id bigint", [(20,)])))
    draft.delete(SYNONYMS, save_scratch(make_df(spark, "id bigint", [(7,)])))
    draft.append(XREFS, make_df(spark, XREFS, [(1, 8, "D1")]))
    snapshot = draft.publish()

    digests = refresh_digests(digest_store, source)
    assert digests.count == SIZE and bag(digests.rows) == bag(
        term_digests(snapshot.catalog())
    )
    updated = [1, 7, 8]
    inserted = [SIZE]
    orphaned = [40, 41]
    resolved_orphans = [90]
    assert digest_store.current().size(DIGESTS) == SIZE - 1 + len(
        updated + inserted + orphaned + resolved_orphans
    )
    refresh_digests(digest_store, source)
    assert digest_store.current().version == 2


def test_compare_command_persists_digests_for_both_stores(spark, tmp_path):
    stores = [
        Store.create(
            spark, tmp_path / str(n), {TERMS: make_df(spark, TERMS, map(term, (0, n)))}
        )
        for n in (1, 2)
    ]
    options = ["--digests", str(tmp_path / "kept"), "--output", str(tmp_path / "out")]
    assert (
        cli.main(
            ["compare", *(store.folder.path for store in stores), *options],
            environ={},
            spark=spark,
        )
        == 0
    )
    assert bag(spark.read.parquet(options[-1])) == bag(
        [("T:1", "only_first", []), ("T:2", "only_second", [])]
    )
    assert Store(spark, tmp_path / "kept" / "second").current().size(DIGESTS) == 2


def test_refresh_raises_if_source_store_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        refresh_digests(
            Store(spark, tmp_path / "kept"), Store(spark, tmp_path / "absent")
        )
