"""Incremental refresh of a clustered replica after updates, inserts and deletes in its source store."""

from termlake.plans import following, lookups, maintenance
from termlake.schema import EDGES, TERMS, XREFS
from termlake.sources.store import Store
from termlake.workspace import save_scratch
from tests.building import at, make_df, iri_of, term
from tests.comparing import bag

SIZE = 2048


def ids(result: lookups.LookupResult) -> list[int]:
    return sorted(row.id for row in result.rows.collect())


def test_get_row_changes_returns_net_changes_across_versions(spark, tmp_path):
    store = Store.create(
        spark,
        tmp_path,
        {XREFS: make_df(spark, XREFS, [(n, n, "D") for n in range(9)])},
        3,
    )
    draft = store.draft()
    draft.upsert(
        XREFS,
        make_df(
            spark, XREFS, [(0, 0, "D", "edited"), (1, 1, "D", "edited"), (9, 9, "D")]
        ),
    )
    draft.publish()
    draft = store.draft()
    draft.delete(XREFS, save_scratch(make_df(spark, "id bigint", zip([2, 3, 4, 9]))))
    reverted_row = (1, 1, "D")
    row_with_new_id = (30, 3, "D")
    row_with_new_term = (4, 40, "D")
    draft.upsert(
        XREFS, make_df(spark, XREFS, [reverted_row, row_with_new_id, row_with_new_term])
    )
    changes_df = following.get_row_changes(
        store.at(1), draft.publish(), XREFS
    ).rows.drop("mesh_id")
    assert bag(changes_df) == bag(
        [
            (0, 0, "edited", False),
            (2, 2, None, True),
            (3, 3, None, True),
            (30, 3, None, False),
            (4, 40, None, False),
        ]
    )


def test_refresh_writes_deltas_for_small_changes_and_reclusters_after_large_changes(
    spark, tmp_path
):
    tables = {
        TERMS: [term(n, updated_at=at(n)) for n in range(SIZE)],
        EDGES: [(n, n, n // 4) for n in range(SIZE)],
    }
    dfs_by_table = {
        table: make_df(spark, table, rows) for table, rows in tables.items()
    }
    source = Store.create(spark, tmp_path / "source", dfs_by_table)
    replica = Store(spark, tmp_path / "copy")
    first = lookups.refresh_clustered(replica, source)
    assert lookups.refresh_clustered(replica, source).version == first.version

    draft = source.draft()
    draft.upsert(
        TERMS,
        make_df(
            spark,
            TERMS,
            [term(9, iri="moved", updated_at=at(-1)), term(SIZE, iri=iri_of("T:9"))],
        ),
    )
    draft.append(EDGES, make_df(spark, EDGES, [(SIZE, SIZE, 2)]))
    maintenance.delete_terms(draft, "id = 10")
    second = lookups.refresh_clustered(replica, source)
    assert all(
        set(second.read(table).inputFiles()) == set(first.read(table).inputFiles())
        for table in tables
    )
    assert [second.size(lookups.RECENT_CHANGE_TABLES[table]) for table in tables] == [
        3,
        6,
    ]

    term_lookup = lookups.TermLookup(second)
    result = term_lookup.by_iri([iri_of("T:9"), iri_of("T:10")])
    assert ids(result) == [SIZE] and result.rows_read < result.rows_stored
    assert ids(term_lookup.children_of(["T:2"])) == [8, 9, 11, SIZE]
    assert ids(term_lookup.updated_within(at(8), at(12))) == [8, 11]
    assert ids(term_lookup.updated_within(at(-1), at(1))) == [0, 9]
    assert ids(lookups.TermLookup(first).by_iri([iri_of("T:9")])) == [9]

    draft = source.draft()
    draft.upsert(
        TERMS,
        make_df(spark, TERMS, [term(n, iri=f"new {n}") for n in (9, *range(100, 400))]),
    )
    draft.publish()
    third = lookups.refresh_clustered(replica, source)
    assert [third.size(lookups.RECENT_CHANGE_TABLES[table]) for table in tables] == [
        0,
        6,
    ]
    assert ids(
        lookups.TermLookup(third).by_iri(
            ["moved", "new 100", iri_of("T:9"), iri_of("T:10")]
        )
    ) == [100, SIZE]
